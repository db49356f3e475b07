SELECT dealer_id, month, (row_number() OVER by_miss)::INTEGER AS position,
    part_no, part_type, order_qty, predicted_qty, predicted_qty - order_qty AS miss_qty
FROM score_saved_forecasts
LEFT JOIN segment_parts USING (dealer_id, part_no)
WINDOW by_miss AS (PARTITION BY dealer_id, month ORDER BY abs(predicted_qty - order_qty) DESC, part_no)
QUALIFY position <= 10
