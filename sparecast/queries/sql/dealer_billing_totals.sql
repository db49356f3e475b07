SELECT dealer_id, count(*) AS part_count, sum(order_count)::BIGINT AS order_count, sum(value)::DOUBLE AS value,
    100 * sum(value)::DOUBLE / nullif(sum(sum(value)) OVER (), 0)::DOUBLE AS network_pct
FROM billed_parts
GROUP BY dealer_id
