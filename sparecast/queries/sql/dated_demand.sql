-- Daily demand that has a dealer and a date, with its week and month.
SELECT *, order_date + (7 - isodow(order_date))::INTEGER AS week_end, strftime(order_date, '%Y-%m') AS month
FROM daily_demand
WHERE dealer_id IS NOT NULL AND order_date IS NOT NULL
