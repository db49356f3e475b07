WITH everything AS (
    SELECT dealer_id, week_end, sum(order_qty) AS all_order_qty
    FROM inlier_days
    WHERE month = strftime(week_end, '%Y-%m')
    GROUP BY ALL
)
SELECT dealer_id, week_end, count(*) AS matched_parts, sum(order_qty) AS order_qty,
    sum(predicted_qty)::BIGINT AS predicted_qty, sum(if(part_type IS NULL, 0, order_qty)) AS classified_order_qty,
    sum(if(part_type IS NULL, 0, predicted_qty))::BIGINT AS classified_predicted_qty, all_order_qty
FROM part_week_accuracy
LEFT JOIN segment_parts USING (dealer_id, part_no)
JOIN everything USING (dealer_id, week_end)
GROUP BY ALL
