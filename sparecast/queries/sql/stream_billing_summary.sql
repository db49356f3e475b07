SELECT * FROM billing_summary
