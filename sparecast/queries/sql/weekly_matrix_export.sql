SELECT dealer_id, part_no, week_end, sum(order_qty)::BIGINT AS order_qty
FROM inlier_days
GROUP BY ALL
