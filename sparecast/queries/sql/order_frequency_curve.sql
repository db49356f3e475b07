SELECT dealer_id, part_no, count_rank AS position, order_count,
    100 * order_count / dealer_count AS order_pct, 100 * running_count / dealer_count AS cum_order_pct, fms_class
FROM classified_parts
