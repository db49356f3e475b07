WITH pairs AS (
    SELECT dealer_id, order_date + (7 - isodow(order_date))::INTEGER AS week_end, coalesce(quantity, 0) AS units,
        make_timestamp(epoch_us(l.synced_at))::DATE > week_end AS late
    FROM order_lines l
    JOIN order_headers USING (dealer_id, branch_id, sale_order_id)
    WHERE order_date IS NOT NULL
)
SELECT dealer_id, week_end, count(*) AS line_count, sum(units)::DOUBLE AS quantity,
    count(*) FILTER (late) AS late_count, sum(if(late, units, 0))::DOUBLE AS late_quantity
FROM pairs
GROUP BY ALL
