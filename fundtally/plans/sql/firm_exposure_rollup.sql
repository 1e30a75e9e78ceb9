-- uses: positions
WITH equities AS (
    SELECT symbol AS code, min(country) AS country, min(sector) AS sector FROM equity_reference GROUP BY 1
), bonds AS (
    SELECT code, min(country) AS country
    FROM (SELECT unnest([isin, sedol]) AS code, country FROM bond_reference)
    GROUP BY 1
), classified AS (
    SELECT report_year, report_month, fund_name, market_value,
           CASE WHEN e.code IS NOT NULL THEN 'Equities' WHEN b.code IS NOT NULL THEN 'Government Bonds'
                ELSE 'Other' END AS asset_class,
           coalesce(CASE WHEN e.code IS NOT NULL THEN e.country ELSE b.country END, 'Unknown') AS country,
           coalesce(e.sector, 'Unknown') AS sector
    FROM positions
    LEFT JOIN equities AS e ON e.code = instrument_id
    LEFT JOIN bonds AS b ON b.code = instrument_id
)
SELECT report_year, report_month, (3 - bit_count(grouping(asset_class, country, sector)))::INT AS depth,
       asset_class, country, sector, count(*) AS positions, count(DISTINCT fund_name) AS funds,
       coalesce(sum(market_value) FILTER (market_value > 0), 0) AS long_value,
       coalesce(sum(market_value) FILTER (market_value < 0), 0) AS short_value
FROM classified
GROUP BY report_year, report_month, ROLLUP (asset_class, country, sector)
