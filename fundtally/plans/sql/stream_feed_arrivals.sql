-- uses: feed_file_names, data_lines
SELECT make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date, status, count(*) AS files,
       count(DISTINCT fund_name) AS funds, coalesce(sum(lines), 0)::BIGINT AS data_lines
FROM feed_files
JOIN feed_file_names USING (file_name)
LEFT JOIN (SELECT file_name, count(*) AS lines FROM data_lines GROUP BY file_name) USING (file_name)
GROUP BY ALL
