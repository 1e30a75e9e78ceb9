-- uses: positions, report_month_prices
WITH quoted AS (
    SELECT instrument_id AS id, make_date(report_year, report_month, 1) AS quoted_in FROM report_month_prices
), explained AS (
    SELECT *,
           CASE WHEN instrument_id IS NULL THEN 'no_id'
                WHEN EXISTS (FROM quoted WHERE id = instrument_id AND quoted_in = month_start) THEN NULL
                WHEN EXISTS (FROM quoted
                             WHERE quoted_in = month_start
                               AND translate(trim(id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                                   = translate(trim(instrument_id, ' '),
                                               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
                    THEN 'spelling'
                WHEN EXISTS (FROM quoted WHERE id = instrument_id AND quoted_in < month_start) THEN 'priced_earlier'
                WHEN EXISTS (FROM quoted WHERE id = instrument_id) THEN 'priced_later'
                ELSE 'never_priced' END AS reason,
           sum(abs(market_value)) OVER (PARTITION BY fund_name, month_start) AS fund_value
    FROM positions
)
SELECT fund_name, report_year, report_month, reason, count(*) AS positions,
       sum(coalesce(abs(market_value), 0)) AS gross_value,
       sum(coalesce(abs(market_value), 0)) / nullif(max(fund_value), 0) AS value_share
FROM explained
WHERE reason IS NOT NULL
GROUP BY ALL
