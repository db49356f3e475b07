WITH ordered AS (
    SELECT dealer_id, part_no, month, 0 AS billed, order_qty::DECIMAL(28, 2) AS demanded
    FROM dated_demand
    WHERE part_no IS NOT NULL AND order_qty IS NOT NULL AND order_date BETWEEN DATE '2021-12-31' AND DATE '2024-03-01'
        AND dealer_id IN (SELECT dealer_id FROM dealer_master)
), months AS (
    SELECT dealer_id, part_no, month, coalesce(sum(billed), 0) AS billed, sum(demanded) AS demanded
    FROM (
        SELECT * FROM ordered
        UNION ALL
        SELECT dealer_id, part_no, strftime(order_date, '%Y-%m'), order_qty, 0
        FROM billing_outcomes
        WHERE outcome = 'kept' AND dealer_id IN (SELECT dealer_id FROM ordered)
    )
    GROUP BY ALL
)
SELECT dealer_id, part_no, month, coalesce(part_type, 'Unclassified') AS part_type,
    billed::DOUBLE AS billed_qty, demanded::DOUBLE AS demand_qty,
    (sum(billed - demanded) OVER (PARTITION BY dealer_id, part_no ORDER BY month))::DOUBLE AS balance_qty
FROM months
LEFT JOIN segment_parts USING (dealer_id, part_no)
