-- uses: pricing_breaks_detail, combined_instrument_pricing
SELECT fund_name, report_year, report_month, instrument_id, fund_price, ref_price,
       CASE WHEN ratio BETWEEN 90 AND 110 OR ratio BETWEEN 0.009 AND 0.011 THEN 'unit'
            WHEN last_quoted IS NOT NULL THEN 'stale'
            WHEN abs(price_break) < 0.051 THEN 'rounding'
            ELSE 'unexplained' END AS cause,
       CASE WHEN cause = 'stale' THEN last_quoted END AS stale_date
FROM (SELECT *, fund_price / nullif(ref_price, 0) AS ratio,
             (SELECT max(price_date)
              FROM combined_instrument_pricing AS q
              WHERE q.instrument_id = b.instrument_id AND q.price = b.fund_price
                AND b.ref_date - q.price_date BETWEEN 1 AND 45) AS last_quoted
      FROM pricing_breaks_detail AS b
      WHERE price_break <> 0)
