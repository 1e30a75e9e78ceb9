-- uses: quotes_with_month_edges
SELECT DISTINCT * EXCLUDE (price_date) FROM quotes_with_month_edges
