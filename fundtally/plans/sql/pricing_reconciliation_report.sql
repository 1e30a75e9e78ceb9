-- uses: pricing_reconciliation
SELECT * FROM pricing_reconciliation
