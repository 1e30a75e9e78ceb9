-- uses: offered_positions, positions
WITH appended AS (
    SELECT *
    FROM offered_positions
    ANTI JOIN positions USING (fund_name, report_year, report_month, instrument_id)
    WHERE instrument_id IS NOT NULL
    QUALIFY turn = min(turn) OVER (PARTITION BY fund_name, report_year, report_month, instrument_id)
), held AS (
    FROM positions UNION ALL BY NAME FROM appended
), assessed AS (
    SELECT file_name,
           CASE WHEN instrument_id IS NULL THEN 'keyless'
                WHEN turn IN (SELECT turn FROM appended) THEN 'appended'
                WHEN EXISTS (FROM held AS h
                             WHERE h.fund_name = o.fund_name AND h.instrument_id = o.instrument_id
                               AND h.report_year = o.report_year AND h.report_month = o.report_month
                               AND (h.financial_type, h.symbol, h.security_name, h.security_identifier,
                                    h.price, h.quantity, h.realised_pl, h.market_value)
                                   IS NOT DISTINCT FROM
                                   (o.financial_type, o.symbol, o.security_name, o.security_identifier,
                                    o.price, o.quantity, o.realised_pl, o.market_value)) THEN 'replay'
                ELSE 'conflict' END AS outcome
    FROM offered_positions AS o
)
SELECT file_name, count(*) FILTER (outcome = 'appended') AS appended, count(*) FILTER (outcome = 'replay') AS replays,
       count(*) FILTER (outcome = 'conflict') AS conflicts, count(*) FILTER (outcome = 'keyless') AS keyless
FROM assessed
GROUP BY file_name
