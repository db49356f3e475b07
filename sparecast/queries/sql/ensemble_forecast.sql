SELECT f.dealer_id, part_no, week_end, string_agg(f.model, '+' ORDER BY position) AS members,
    avg(forecast_qty) AS forecast_qty, avg(lower_qty) AS lower_qty, avg(upper_qty) AS upper_qty
FROM forecast_intervals f
LEFT JOIN candidate_scores USING (dealer_id, model)
WHERE coalesce(position <= 3, f.model = 'last')
GROUP BY ALL
