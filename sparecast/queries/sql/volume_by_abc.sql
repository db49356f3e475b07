SELECT dealer_id, month,
    sum(order_qty) FILTER (abc_class = 'A') AS a_order_qty,
    sum(order_qty) FILTER (abc_class = 'B') AS b_order_qty,
    sum(order_qty) FILTER (abc_class = 'C') AS c_order_qty,
    (sum(predicted_qty) FILTER (abc_class = 'A'))::BIGINT AS a_predicted_qty,
    (sum(predicted_qty) FILTER (abc_class = 'B'))::BIGINT AS b_predicted_qty,
    (sum(predicted_qty) FILTER (abc_class = 'C'))::BIGINT AS c_predicted_qty
FROM score_saved_forecasts
JOIN segment_parts USING (dealer_id, part_no)
WHERE order_qty > 10 AND predicted_qty > 10
GROUP BY ALL
