SELECT dealer_id, month,
    avg(mape) FILTER (part_type = 'Runner') AS runner_mape,
    avg(mape) FILTER (part_type = 'Repeater') AS repeater_mape,
    avg(mape) FILTER (part_type = 'Stranger') AS stranger_mape,
    avg(smape) FILTER (part_type = 'Runner') AS runner_smape,
    avg(smape) FILTER (part_type = 'Repeater') AS repeater_smape,
    avg(smape) FILTER (part_type = 'Stranger') AS stranger_smape
FROM score_saved_forecasts
JOIN segment_parts USING (dealer_id, part_no)
GROUP BY ALL
