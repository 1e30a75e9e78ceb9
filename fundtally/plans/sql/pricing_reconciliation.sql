-- uses: pricing_breaks_detail
SELECT fund_name, financial_type, instrument_id, report_year, report_month, price_break FROM pricing_breaks_detail
