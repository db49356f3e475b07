-- The complete demand rows after January 2024, each with its series' quartiles and fences.
SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (
    SELECT *, quantile_cont(order_qty, 0.25) OVER series AS q1, quantile_cont(order_qty, 0.5) OVER series AS median,
        quantile_cont(order_qty, 0.75) OVER series AS q3
    FROM dated_demand
    WHERE part_no IS NOT NULL AND order_qty IS NOT NULL AND order_date > DATE '2024-01-31'
    WINDOW series AS (PARTITION BY dealer_id, part_no)
)
