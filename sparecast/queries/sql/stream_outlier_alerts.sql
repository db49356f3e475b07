WITH quartiles AS (
    SELECT dealer_id, part_no, quantile_cont(order_qty, 0.25) AS q1, quantile_cont(order_qty, 0.75) AS q3
    FROM history_days
    WHERE order_date <= DATE '2024-01-31'
    GROUP BY ALL
)
SELECT dealer_id, part_no, order_date, order_qty,
    q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM dated_demand
JOIN quartiles USING (dealer_id, part_no)
WHERE order_date > DATE '2024-01-31' AND order_qty NOT BETWEEN lower_fence AND upper_fence
