-- Exact totals per dealer and part, with the part's rank and running totals within its dealer.
WITH totals AS (
    SELECT dealer_id, part_no, count(*) AS order_count,
        coalesce(sum(billing_amount), 0) AS value, coalesce(sum(order_qty), 0) AS qty
    FROM billing_outcomes
    WHERE outcome = 'kept'
    GROUP BY dealer_id, part_no
)
SELECT *,
    row_number() OVER by_value AS value_rank,
    sum(value) OVER by_value AS running_value,
    sum(value) OVER (PARTITION BY dealer_id) AS dealer_value,
    row_number() OVER by_count AS count_rank,
    sum(order_count) OVER by_count AS running_count,
    sum(order_count) OVER (PARTITION BY dealer_id) AS dealer_count
FROM totals
WINDOW by_value AS (PARTITION BY dealer_id ORDER BY value DESC, part_no),
    by_count AS (PARTITION BY dealer_id ORDER BY order_count DESC, part_no)
