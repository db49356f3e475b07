SELECT dealer_id, 'value' AS measure, value_rank::INTEGER AS position, part_no, value::DOUBLE AS value, order_count
FROM billed_parts
WHERE value_rank <= 10
UNION ALL
SELECT dealer_id, 'order_count', count_rank::INTEGER, part_no, value::DOUBLE, order_count
FROM billed_parts
WHERE count_rank <= 10
