SELECT * FROM daily_demand WHERE dealer_id = '0700' AND order_date > DATE '2024-01-20'
