WITH sundays AS (
    SELECT dealer_id, unnest(generate_series(min(week_end), DATE '2024-03-10', INTERVAL 7 DAY))::DATE AS week_end
    FROM weekly_matrix_export
    GROUP BY dealer_id
),
means AS (SELECT dealer_id, part_no, trunc(avg(order_qty))::BIGINT AS mean_qty FROM weekly_matrix_export GROUP BY ALL),
trading AS (SELECT DISTINCT dealer_id, week_end, true AS traded FROM weekly_matrix_export)
SELECT dealer_id, part_no, week_end, coalesce(order_qty, if(traded, mean_qty, 0)) AS order_qty,
    CASE WHEN w.order_qty IS NOT NULL THEN 'observed' WHEN traded THEN 'mean' ELSE 'zero' END AS source
FROM means
JOIN sundays USING (dealer_id)
LEFT JOIN trading USING (dealer_id, week_end)
LEFT JOIN weekly_matrix_export w USING (dealer_id, part_no, week_end)
