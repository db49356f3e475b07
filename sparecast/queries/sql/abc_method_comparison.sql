SELECT dealer_id, quantile_class, pareto_class, count(*) AS part_count, sum(value)::DOUBLE AS value,
    count(*) FILTER (quantile_type <> pareto_type) AS retyped_parts
FROM classified_parts
GROUP BY ALL
