-- uses: feed_file_names, positions
WITH reports AS (
    SELECT DISTINCT fund_name, month_start, NULL::DATE AS arrived_on FROM positions
    UNION ALL
    SELECT fund_name, date_trunc('month', report_date)::DATE, make_timestamp(epoch_us(arrived_at))::DATE
    FROM feed_file_names
    JOIN feed_files USING (file_name)
    WHERE status = 'ok'
), spans AS (
    SELECT fund_name, min(month_start) AS first_month, (SELECT max(month_start) FROM reports) AS latest
    FROM feed_rules
    LEFT JOIN reports USING (fund_name)
    GROUP BY fund_name
), expected AS (
    SELECT fund_name,
           unnest(generate_series(coalesce(first_month, latest), latest, INTERVAL 1 MONTH))::DATE AS month_start
    FROM spans
)
SELECT fund_name, year(month_start)::INT AS report_year, month(month_start)::INT AS report_month,
       count(arrived_on) AS files, (min(arrived_on) - last_day(month_start))::INT AS days_to_arrive,
       CASE WHEN count(reports.fund_name) > files THEN 'stored'
            WHEN files = 0 THEN 'missing'
            WHEN days_to_arrive > 10 THEN 'late'
            ELSE 'on_time' END AS status
FROM expected
LEFT JOIN reports USING (fund_name, month_start)
GROUP BY fund_name, month_start
