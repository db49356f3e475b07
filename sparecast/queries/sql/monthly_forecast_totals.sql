SELECT dealer_id, run, part_no, strftime(week_end, '%Y-%m') AS month, count(*)::INTEGER AS week_count,
    sum(predicted_qty)::BIGINT AS predicted_qty
FROM load_saved_forecasts
GROUP BY ALL
