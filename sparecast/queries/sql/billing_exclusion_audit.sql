SELECT dealer_id, outcome, count(*) AS line_count, coalesce(sum(billing_amount), 0)::DOUBLE AS value
FROM billing_outcomes
GROUP BY ALL
