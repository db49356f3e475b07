-- Each billed part with its class under both ABC methods, its FMS class and the resulting part types.
WITH edges AS (
    SELECT round(quantile_cont(value::DOUBLE, 0.8), 5) AS edge_80, round(quantile_cont(value::DOUBLE, 0.95), 5) AS edge_95
    FROM billed_parts
),
classes AS (
    SELECT *, (SELECT edge_80 FROM edges) AS edge_80, (SELECT edge_95 FROM edges) AS edge_95,
        CASE
            WHEN value::DOUBLE <= (SELECT edge_80 FROM edges) THEN 'A'
            WHEN value::DOUBLE <= (SELECT edge_95 FROM edges) THEN 'B'
            ELSE 'C'
        END AS quantile_class,
        CASE
            WHEN dealer_value <= 0 THEN 'C'
            WHEN running_value * 100 <= dealer_value * 80 THEN 'A'
            WHEN running_value * 100 <= dealer_value * 95 THEN 'B'
            ELSE 'C'
        END AS pareto_class,
        CASE
            WHEN running_count * 100 <= dealer_count * 80 THEN 'F'
            WHEN running_count * 100 <= dealer_count * 95 THEN 'M'
            ELSE 'S'
        END AS fms_class
    FROM billed_parts
)
SELECT *,
    CASE
        WHEN quantile_class || fms_class IN ('AF', 'AM', 'BF') THEN 'Runner'
        WHEN quantile_class || fms_class IN ('BM', 'CF') THEN 'Repeater'
        ELSE 'Stranger'
    END AS quantile_type,
    CASE
        WHEN pareto_class || fms_class IN ('AF', 'AM', 'BF') THEN 'Runner'
        WHEN pareto_class || fms_class IN ('BM', 'CF') THEN 'Repeater'
        ELSE 'Stranger'
    END AS pareto_type
FROM classes
