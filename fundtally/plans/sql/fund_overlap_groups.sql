-- uses: similar_fund_pairs
WITH RECURSIVE links AS (
    SELECT report_year, report_month, unnest([fund_a, fund_b]) AS fund_name, unnest([fund_b, fund_a]) AS neighbour
    FROM similar_fund_pairs
), reach AS (
    SELECT fund_name, report_year, report_month, fund_name AS origin FROM fund_positions
    UNION
    SELECT neighbour, report_year, report_month, origin
    FROM reach
    JOIN links USING (fund_name, report_year, report_month)
)
SELECT fund_name, report_year, report_month, min(origin) AS group_name, count(*) AS group_size FROM reach GROUP BY ALL
