SELECT dealer_id, part_no, order_date, order_qty, lower_fence, upper_fence
FROM recent_days
WHERE order_qty NOT BETWEEN lower_fence AND upper_fence
