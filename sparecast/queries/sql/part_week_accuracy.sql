SELECT *, 100 * abs(order_qty - predicted_qty) / nullif(abs(order_qty), 0) AS mape,
    200 * abs(order_qty - predicted_qty) / nullif(abs(order_qty) + abs(predicted_qty), 0) AS smape
FROM month_actuals
JOIN month_forecasts USING (dealer_id, part_no, week_end, month)
