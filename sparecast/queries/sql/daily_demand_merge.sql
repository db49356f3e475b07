WITH first_load AS (
    SELECT h.dealer_id, l.part_no, h.order_date, round(sum(l.quantity), 0)::DOUBLE AS order_qty
    FROM order_lines l
    LEFT JOIN order_headers h
        ON h.dealer_id = l.dealer_id AND h.branch_id = l.branch_id AND h.sale_order_id = l.sale_order_id
        AND epoch_us(h.synced_at) < epoch_us(TIMESTAMP '2024-02-01')
    WHERE epoch_us(l.synced_at) < epoch_us(TIMESTAMP '2024-02-01')
    GROUP BY ALL
),
days AS (
    SELECT dealer_id, part_no, order_date,
        CASE WHEN count(*) = 2 THEN 'update' WHEN bool_or(is_new) THEN 'insert' ELSE 'delete' END AS change,
        max(order_qty) FILTER (NOT is_new) AS old_qty, max(order_qty) FILTER (is_new) AS new_qty
    FROM (SELECT *, false AS is_new FROM first_load UNION ALL SELECT *, true FROM daily_demand)
    GROUP BY dealer_id, part_no, order_date
)
SELECT * FROM days WHERE change <> 'update' OR old_qty IS DISTINCT FROM new_qty
