WITH sent AS (
    SELECT dealer_id, branch_id, sale_order_id, count(*) AS headers, max(order_date) AS order_date
    FROM order_headers
    GROUP BY ALL
)
SELECT dealer_id,
    CASE
        WHEN dealer_id IS NULL OR branch_id IS NULL OR sale_order_id IS NULL THEN 'null_key'
        WHEN headers IS NULL THEN 'no_header'
        WHEN headers > 1 THEN 'repeated_header'
        WHEN order_date IS NULL THEN 'undated_header'
        ELSE 'matched'
    END AS status,
    count(*) AS line_count, coalesce(sum(quantity), 0)::DOUBLE AS quantity,
    coalesce(sum(quantity * (headers - 1)), 0)::DOUBLE AS surplus_quantity
FROM order_lines
LEFT JOIN sent USING (dealer_id, branch_id, sale_order_id)
GROUP BY ALL
