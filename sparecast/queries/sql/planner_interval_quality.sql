WITH intervals AS (
    SELECT f.dealer_id, f.part_no, origin, f.week_end, lower_qty, upper_qty, coalesce(sum(order_qty), 0) AS a
    FROM load_planner_forecasts f
    LEFT JOIN daily_demand d
        ON d.dealer_id = f.dealer_id AND d.part_no = f.part_no AND d.order_date BETWEEN f.week_end - 6 AND f.week_end
    WHERE lower_qty <= upper_qty
    GROUP BY ALL
)
SELECT dealer_id, origin, count(*) AS interval_count, count(*) FILTER (a < lower_qty) AS below_count,
    count(*) FILTER (a > upper_qty) AS above_count, avg((a BETWEEN lower_qty AND upper_qty)::INTEGER) AS containment,
    avg(upper_qty - lower_qty) AS mean_width
FROM intervals
GROUP BY ALL
