SELECT dealer_id, (row_number() OVER (PARTITION BY dealer_id ORDER BY order_date DESC))::INTEGER AS position,
    part_no, order_date, order_qty
FROM daily_demand
WHERE part_no = 'LU1000450' AND dealer_id IS NOT NULL AND order_date IS NOT NULL
QUALIFY position <= 5
