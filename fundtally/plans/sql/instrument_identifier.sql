-- uses: positions
SELECT * EXCLUDE (month_start) FROM positions
