-- uses: combined_instrument_pricing
WITH offered AS (
    SELECT CASE financial_type WHEN 'Equities' THEN 'equity_prices' ELSE 'bond_prices' END AS source_table,
           instrument_id AS id, price_date, [price::TEXT] AS content,
           CASE WHEN price_date IS NULL THEN 'bad_date' WHEN price IS NULL OR price <= 0 THEN 'bad_price' END AS fault
    FROM combined_instrument_pricing
    UNION ALL
    SELECT 'bond_reference', isin, NULL, [sedol, security_name, country, coupon_rate::TEXT, maturity_date::TEXT], NULL
    FROM bond_reference
    UNION ALL
    SELECT 'equity_reference', symbol, NULL, [security_name, country, sector, industry], NULL
    FROM equity_reference
), assessed AS (
    SELECT source_table,
           CASE WHEN id IS NULL OR id = '' THEN 'no_id'
                WHEN fault IS NOT NULL THEN fault
                WHEN row_number() OVER (PARTITION BY source_table, id, price_date, content) > 1 THEN 'repeat'
                WHEN count(DISTINCT content) OVER (PARTITION BY source_table, id, price_date, fault) > 1 THEN 'conflict'
                ELSE 'loaded' END AS outcome
    FROM offered
)
SELECT source_table, outcome, count(*) AS row_count FROM assessed GROUP BY ALL
