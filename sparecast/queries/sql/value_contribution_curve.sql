SELECT dealer_id, part_no, value_rank AS position, value::DOUBLE AS value,
    100 * value::DOUBLE / nullif(dealer_value, 0)::DOUBLE AS value_pct,
    100 * running_value::DOUBLE / nullif(dealer_value, 0)::DOUBLE AS cum_value_pct
FROM billed_parts
