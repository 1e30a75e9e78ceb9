-- uses: data_lines
SELECT file_name, line_no,
       CASE WHEN len(fields) < 8 THEN 'too_few_fields' WHEN len(fields) > 8 THEN 'too_many_fields'
            ELSE 'bad_number' END AS reason,
       bad_column, line AS raw_line
FROM (SELECT *, CASE WHEN len(fields) <> 8 THEN NULL
                     WHEN fields[5] <> '' AND numbers[5] IS NULL THEN 'price'
                     WHEN fields[6] <> '' AND numbers[6] IS NULL THEN 'quantity'
                     WHEN fields[7] <> '' AND numbers[7] IS NULL THEN 'realised_pl'
                     WHEN fields[8] <> '' AND numbers[8] IS NULL THEN 'market_value' END AS bad_column
      FROM data_lines)
WHERE len(fields) <> 8 OR bad_column IS NOT NULL
