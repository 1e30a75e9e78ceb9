-- uses: data_lines, feed_file_names
SELECT nullif(fields[1], '') AS financial_type, nullif(fields[2], '') AS symbol,
       nullif(fields[3], '') AS security_name, nullif(fields[4], '') AS security_identifier,
       numbers[5] AS price, numbers[6] AS quantity, numbers[7] AS realised_pl, numbers[8] AS market_value,
       fund_name, report_ts, year(report_date)::INT AS report_year, month(report_date)::INT AS report_month,
       nullif(CASE WHEN fields[1] = 'Equities' THEN fields[2] ELSE fields[4] END, '') AS instrument_id,
       nullif(fields[9], '') AS ninth_field, file_name, line_no,
       row_number() OVER (ORDER BY arrived_at, file_name, line_no) AS turn
FROM data_lines
JOIN feed_file_names USING (file_name)
WHERE status = 'ok'
