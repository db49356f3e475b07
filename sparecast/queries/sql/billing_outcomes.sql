-- Every billing line with the first reason for leaving it out of segmentation, or 'kept'.
SELECT *,
    CASE
        WHEN NOT EXISTS (SELECT 1 FROM dealer_master m WHERE m.dealer_id = b.dealer_id) THEN 'unknown_dealer'
        WHEN order_date IS NULL OR order_date NOT BETWEEN DATE '2021-12-31' AND DATE '2024-03-01' THEN 'outside_dates'
        WHEN order_type IS NULL
            OR order_type NOT IN ('ZCCP', 'ZSIF', 'ZSTK', 'ZVOR', 'ZHST', 'ZBLK', 'ZRED', 'ZYEW', 'ZGRN')
            THEN 'other_order_type'
        WHEN part_no IS NULL THEN 'missing_part'
        ELSE 'kept'
    END AS outcome
FROM billing_lines b
