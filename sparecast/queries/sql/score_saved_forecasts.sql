SELECT *, 100 * abs(order_qty - predicted_qty) / nullif(abs(order_qty), 0) AS mape,
    200 * abs(order_qty - predicted_qty) / nullif(abs(order_qty) + abs(predicted_qty), 0) AS smape
FROM (
    SELECT dealer_id, part_no, month, sum(order_qty) AS order_qty, sum(predicted_qty)::BIGINT AS predicted_qty
    FROM part_week_accuracy
    GROUP BY ALL
)
