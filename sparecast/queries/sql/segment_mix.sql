SELECT dealer_id, quantile_class || fms_class AS class_code, quantile_type AS part_type, count(*) AS part_count,
    sum(order_count)::BIGINT AS order_count, sum(value)::DOUBLE AS value,
    100 * sum(value)::DOUBLE / nullif(max(dealer_value), 0)::DOUBLE AS value_pct
FROM classified_parts
GROUP BY ALL
