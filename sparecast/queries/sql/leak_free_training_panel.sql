WITH known AS (
    SELECT *, quantile_cont(order_qty, 0.25) OVER series AS q1, quantile_cont(order_qty, 0.75) OVER series AS q3
    FROM history_days
    WHERE order_date <= DATE '2023-11-26'
    WINDOW series AS (PARTITION BY dealer_id, part_no)
),
weekly AS (
    SELECT dealer_id, part_no, week_end, sum(order_qty)::BIGINT AS sold
    FROM known
    WHERE order_qty BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
    GROUP BY ALL
),
sundays AS (
    SELECT dealer_id, unnest(generate_series(min(week_end), DATE '2023-11-26', INTERVAL 7 DAY))::DATE AS week_end
    FROM weekly
    GROUP BY dealer_id
)
SELECT dealer_id, part_no, week_end, coalesce(sold, if(traded, mean_qty, 0)) AS order_qty,
    CASE WHEN sold IS NOT NULL THEN 'observed' WHEN traded THEN 'mean' ELSE 'zero' END AS source
FROM (SELECT dealer_id, part_no, trunc(avg(sold))::BIGINT AS mean_qty FROM weekly GROUP BY ALL)
JOIN sundays USING (dealer_id)
LEFT JOIN (SELECT DISTINCT dealer_id, week_end, true AS traded FROM weekly) USING (dealer_id, week_end)
LEFT JOIN weekly USING (dealer_id, part_no, week_end)
