-- uses: priced_positions, ranked_returns
WITH sectors AS (
    SELECT fund_name, report_year, report_month,
           coalesce(sector, CASE WHEN isin IS NULL THEN 'Unknown' ELSE 'Government Bonds' END) AS sector,
           coalesce(sum(bom_price * quantity), 0) AS mv_start, coalesce(sum(eom_price * quantity), 0) AS mv_end,
           coalesce(sum(realised_pl), 0) AS realised_pl
    FROM priced_positions
    JOIN ranked_returns USING (fund_name, report_year, report_month)
    LEFT JOIN (SELECT symbol AS code, min(sector) AS sector FROM equity_reference GROUP BY 1) ON code = instrument_id
    LEFT JOIN (SELECT DISTINCT isin FROM bond_reference) ON isin = instrument_id
    GROUP BY 1, 2, 3, 4
)
SELECT *, mv_start / sum(mv_start) OVER fund AS weight,
       (mv_end - mv_start + realised_pl) / sum(mv_start) OVER fund AS contribution
FROM sectors
WINDOW fund AS (PARTITION BY fund_name, report_year, report_month)
