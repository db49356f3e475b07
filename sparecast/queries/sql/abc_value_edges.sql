SELECT quantile_class AS abc_class,
    CASE quantile_class WHEN 'A' THEN max(edge_80) WHEN 'B' THEN max(edge_95) ELSE max(value)::DOUBLE END AS upper_edge,
    count(*) AS row_count, min(value)::DOUBLE AS min_value, max(value)::DOUBLE AS max_value,
    sum(value)::DOUBLE AS total_value
FROM classified_parts
GROUP BY quantile_class
