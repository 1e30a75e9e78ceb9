-- uses: top_performing_fund
SELECT * FROM top_performing_fund
