-- uses: latest_offers, positions
WITH stored AS (
    SELECT fund_name, report_year, report_month, instrument_id,
           sum(quantity) AS old_quantity, sum(market_value) AS old_market_value,
           list([price, quantity, realised_pl, market_value]) AS versions
    FROM positions
    WHERE instrument_id IS NOT NULL
    GROUP BY ALL
), restated AS (
    SELECT fund_name, report_year, report_month FROM stored
    INTERSECT
    SELECT fund_name, report_year, report_month FROM latest_offers
)
SELECT fund_name, report_year, report_month, instrument_id,
       CASE WHEN versions IS NULL THEN 'added' WHEN turn IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       old_quantity, quantity AS new_quantity, old_market_value, market_value AS new_market_value
FROM (FROM stored FULL JOIN latest_offers USING (fund_name, report_year, report_month, instrument_id))
JOIN restated USING (fund_name, report_year, report_month)
WHERE versions IS NULL OR turn IS NULL OR NOT list_contains(versions, [price, quantity, realised_pl, market_value])
