-- uses: successive_holdings
SELECT *, CASE WHEN previous_quantity = 0 THEN 'opened'
               WHEN quantity = 0 THEN 'closed'
               WHEN previous_quantity * quantity < 0 THEN 'reversed'
               WHEN abs(quantity) > abs(previous_quantity) THEN 'increased'
               ELSE 'decreased' END AS change_kind
FROM successive_holdings
WHERE abs(quantity - previous_quantity) > 0.0001
