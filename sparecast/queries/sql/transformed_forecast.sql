WITH smoothed AS (
    SELECT *, avg(clipped_qty) OVER (PARTITION BY dealer_id, part_no ORDER BY week_end ROWS 3 PRECEDING) AS s
    FROM series_transforms
),
logged AS (SELECT dealer_id, part_no, week_end, sign(s) * ln(1 + abs(s)) AS z FROM smoothed),
changes AS (SELECT *, z - lag(z) OVER (PARTITION BY dealer_id, part_no ORDER BY week_end) AS dz FROM logged),
steps AS (
    SELECT dealer_id, part_no, arg_max(z, week_end) AS z, coalesce(avg(dz), 0) AS d, unnest(range(1, 7))::INTEGER AS h
    FROM changes
    WHERE week_end > DATE '2024-01-28' - 13 * 7
    GROUP BY dealer_id, part_no
)
SELECT dealer_id, part_no, DATE '2024-01-28' + 7 * h AS week_end,
    if(exp(z + h * d) - 1 < 1e-9, 0, exp(z + h * d) - 1) AS forecast_qty
FROM steps
