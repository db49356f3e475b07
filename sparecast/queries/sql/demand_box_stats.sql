SELECT dealer_id, part_no, count(*) AS day_count,
    least(min(order_qty) FILTER (order_qty >= lower_fence), q1) AS whisker_low, q1, median, q3,
    greatest(max(order_qty) FILTER (order_qty <= upper_fence), q3) AS whisker_high,
    count(*) FILTER (order_qty NOT BETWEEN lower_fence AND upper_fence) AS outlier_count
FROM recent_days
GROUP BY dealer_id, part_no, q1, median, q3
