-- uses: positions
WITH bonds AS (
    SELECT *, (SELECT max(maturity_date) FROM bond_reference WHERE instrument_id IN (isin, sedol)) AS maturity
    FROM positions
)
SELECT fund_name, report_year, report_month,
       CASE WHEN months <= 0 THEN 'matured'
            WHEN months <= 12 THEN 'up_to_1y'
            WHEN months <= 36 THEN '1_to_3y'
            WHEN months <= 60 THEN '3_to_5y'
            WHEN months <= 120 THEN '5_to_10y'
            ELSE 'over_10y' END AS rung,
       count(*) AS positions, sum(market_value) AS market_value, min(maturity) AS first_maturity
FROM (SELECT *, date_diff('month', month_start, maturity) AS months FROM bonds WHERE maturity IS NOT NULL)
GROUP BY ALL
