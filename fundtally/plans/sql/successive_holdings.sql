-- uses: holdings
WITH compared AS (
    SELECT fund_name, month_start FROM positions
    INTERSECT
    SELECT fund_name, (month_start + INTERVAL 1 MONTH)::DATE FROM positions
), paired AS (
    SELECT fund_name, month_start, instrument_id,
           CASE WHEN held_before THEN quantity_before ELSE 0 END AS previous_quantity,
           CASE WHEN report_year IS NULL THEN 0 ELSE holdings.quantity END AS quantity
    FROM holdings
    FULL JOIN (SELECT fund_name, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, instrument_id,
                      quantity AS quantity_before, true AS held_before
               FROM holdings) USING (fund_name, month_start, instrument_id)
)
SELECT fund_name, year(month_start)::INT AS report_year, month(month_start)::INT AS report_month, instrument_id,
       previous_quantity, quantity
FROM paired
JOIN compared USING (fund_name, month_start)
