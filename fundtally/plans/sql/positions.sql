SELECT *, CASE WHEN financial_type = 'Equities' THEN symbol ELSE security_identifier END AS instrument_id,
       make_date(report_year, report_month, 1) AS month_start
FROM fund_positions
