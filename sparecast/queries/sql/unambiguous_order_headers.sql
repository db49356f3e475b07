SELECT dealer_id, branch_id, sale_order_id, order_date, make_timestamp(epoch_us(synced_at)) AS synced_at
FROM order_headers
QUALIFY count(*) OVER (PARTITION BY dealer_id, branch_id, sale_order_id) = 1
