SELECT dealer_id, part_no, order_count, value::DOUBLE AS value, qty::DOUBLE AS qty
FROM billed_parts
