-- uses: positions, combined_instrument_pricing
WITH closes AS (
    SELECT instrument_id, price_date, max(price) AS price
    FROM combined_instrument_pricing
    WHERE instrument_id IS NOT NULL AND price_date IS NOT NULL AND price > 0
    GROUP BY ALL
), weekdays AS (
    SELECT *, row_number() OVER (PARTITION BY report_year, report_month ORDER BY day DESC) AS scenario
    FROM (SELECT report_year, report_month,
                 last_day(make_date(report_year, report_month, 1)) - unnest(range(100))::INTEGER AS day
          FROM (SELECT DISTINCT report_year, report_month FROM positions))
    WHERE isodow(day) <= 5
), replayed AS (
    SELECT wanted.*, price,
           coalesce(price / lag(price) OVER (PARTITION BY wanted.instrument_id, report_year, report_month ORDER BY day)
                    - 1, 0) AS move
    FROM (FROM (SELECT DISTINCT instrument_id, report_year, report_month FROM positions)
          JOIN weekdays USING (report_year, report_month)) AS wanted
    ASOF LEFT JOIN closes ON closes.instrument_id = wanted.instrument_id AND closes.price_date <= wanted.day
), exposures AS (
    SELECT fund_name, report_year, report_month, instrument_id, quantity * replayed.price AS exposure
    FROM positions JOIN replayed USING (instrument_id, report_year, report_month)
    WHERE scenario = 1 AND quantity * replayed.price IS NOT NULL
), losses AS (
    SELECT fund_name, report_year, report_month, scenario, count(*) AS positions, sum(abs(exposure)) AS gross_exposure,
           -sum(exposure * move) AS loss
    FROM exposures JOIN replayed USING (instrument_id, report_year, report_month)
    WHERE scenario <= 60
    GROUP BY ALL
)
SELECT fund_name, report_year, report_month, max(positions) AS positions, max(gross_exposure) AS gross_exposure,
       max(loss, 3)[3] AS value_at_risk, list_avg(max(loss, 3)) AS expected_shortfall
FROM losses
GROUP BY ALL
