SELECT f.dealer_id, f.part_no, origin, f.week_end, count(order_qty)::INTEGER AS history_weeks, predicted_qty,
    greatest(
        least(predicted_qty, max(order_qty) + 3 * stddev_pop(order_qty)), min(order_qty) - 3 * stddev_pop(order_qty), 0
    ) AS bounded_qty
FROM load_planner_forecasts f
LEFT JOIN weekly_panel p ON p.dealer_id = f.dealer_id AND p.part_no = f.part_no AND p.week_end <= f.origin
GROUP BY f.dealer_id, f.part_no, origin, f.week_end, predicted_qty
