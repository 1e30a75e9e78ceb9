-- uses: feed_file_names
SELECT *, (row_number() OVER (PARTITION BY fund_name, report_date ORDER BY arrived_at, file_name))::INT AS version_no
FROM (SELECT first(file_name ORDER BY arrived_at, file_name) AS file_name, fund_name, report_date,
             make_timestamp(epoch_us(min(arrived_at))) AS arrived_at, count(*) AS copies
      FROM feed_files
      JOIN feed_file_names USING (file_name)
      WHERE status = 'ok'
      GROUP BY fund_name, report_date, csv_text)
