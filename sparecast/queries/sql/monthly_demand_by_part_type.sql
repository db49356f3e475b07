SELECT dealer_id, month, coalesce(part_type, 'Unclassified') AS part_type,
    coalesce(sum(order_qty), 0) AS order_qty, count(DISTINCT part_no) AS part_count
FROM dated_demand
LEFT JOIN segment_parts USING (dealer_id, part_no)
WHERE order_date > DATE '2020-09-01'
GROUP BY ALL
