SELECT dealer_id, month,
    CASE
        WHEN order_qty IS NULL THEN 'unsold'
        WHEN strftime(week_end, '%Y-%m') <> month THEN 'month_end'
        WHEN predicted_qty IS NULL THEN 'unforecast'
        WHEN part_type IS NULL THEN 'unclassified'
        ELSE 'scored'
    END AS outcome,
    count(*) AS part_weeks, coalesce(sum(order_qty), 0) AS order_qty,
    coalesce(sum(predicted_qty), 0)::BIGINT AS predicted_qty
FROM (SELECT * FROM month_actuals FULL JOIN month_forecasts USING (dealer_id, part_no, week_end, month))
LEFT JOIN segment_parts USING (dealer_id, part_no)
GROUP BY dealer_id, month, outcome
