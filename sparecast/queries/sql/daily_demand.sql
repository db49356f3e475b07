SELECT h.dealer_id, l.part_no, h.order_date, round(sum(l.quantity), 0)::DOUBLE AS order_qty
FROM order_lines l
LEFT JOIN order_headers h
    ON h.dealer_id = l.dealer_id AND h.branch_id = l.branch_id AND h.sale_order_id = l.sale_order_id
GROUP BY ALL
