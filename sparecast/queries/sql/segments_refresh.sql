WITH early AS (
    SELECT dealer_id, part_no, count(*) AS order_count, coalesce(sum(billing_amount), 0)::DOUBLE AS value
    FROM billing_outcomes
    WHERE outcome = 'kept' AND epoch_us(posted_at) < epoch_us(TIMESTAMP '2023-12-01')
    GROUP BY dealer_id, part_no
),
first_codes AS (
    SELECT dealer_id, part_no,
        CASE
            WHEN value <= (SELECT round(quantile_cont(value, 0.8), 5) FROM early) THEN 'A'
            WHEN value <= (SELECT round(quantile_cont(value, 0.95), 5) FROM early) THEN 'B'
            ELSE 'C'
        END || CASE
            WHEN 100 * sum(order_count) OVER so_far <= 80 * sum(order_count) OVER dealer THEN 'F'
            WHEN 100 * sum(order_count) OVER so_far <= 95 * sum(order_count) OVER dealer THEN 'M'
            ELSE 'S'
        END AS old_code
    FROM early
    WINDOW dealer AS (PARTITION BY dealer_id), so_far AS (PARTITION BY dealer_id ORDER BY order_count DESC, part_no)
)
SELECT dealer_id, part_no, if(old_code IS NULL, 'insert', 'update') AS change,
    old_code, abc_class || fms_class AS new_code,
    CASE
        WHEN old_code IN ('AF', 'AM', 'BF') THEN 'Runner'
        WHEN old_code IN ('BM', 'CF') THEN 'Repeater'
        WHEN old_code IS NOT NULL THEN 'Stranger'
    END AS old_type,
    part_type AS new_type
FROM segment_parts
LEFT JOIN first_codes USING (dealer_id, part_no)
WHERE old_code IS DISTINCT FROM (abc_class || fms_class)
