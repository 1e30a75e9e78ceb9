-- uses: report_month_prices
SELECT fund_name, p.report_year, p.report_month, sedol, isin,
       CASE WHEN isins > 1 THEN 'ambiguous' WHEN eom_price IS NULL THEN 'no_price' ELSE 'priced' END AS status,
       price AS fund_price, eom_price AS ref_price, price - eom_price AS price_break
FROM fund_positions AS p
JOIN (SELECT sedol, count(DISTINCT isin) AS isins, CASE WHEN count(DISTINCT isin) = 1 THEN min(isin) END AS isin
      FROM bond_reference
      WHERE isin IS NOT NULL
      GROUP BY sedol) ON security_identifier = sedol
LEFT JOIN report_month_prices AS m
       ON instrument_id = isin AND m.report_year = p.report_year AND m.report_month = p.report_month
WHERE financial_type IS DISTINCT FROM 'Equities'
