SELECT dealer_id, order_date, count(*) AS pair_count, coalesce(sum(quantity), 0)::DOUBLE AS quantity,
    count(*) FILTER (l.synced_at < h.synced_at) AS line_first_count
FROM order_lines l
JOIN order_headers h USING (dealer_id, branch_id, sale_order_id)
WHERE abs(epoch_us(l.synced_at) - epoch_us(h.synced_at)) <= 720 * 3600000000
GROUP BY ALL
