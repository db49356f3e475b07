WITH scaled AS (
    SELECT *, coalesce((y - avg(y) OVER series) / nullif(stddev_pop(y) OVER series, 0), 0) AS z
    FROM training_weeks
    WINDOW series AS (PARTITION BY dealer_id, part_no)
)
SELECT dealer_id, part_no, week_end, sign(y) * ln(1 + abs(y)) AS log_qty,
    y - lag(y) OVER (series ORDER BY t) AS diff_qty,
    if(abs(z) <= 1e-9, 0, z) AS standard_qty,
    coalesce((y - min(y) OVER series) / nullif(max(y) OVER series - min(y) OVER series, 0), 0) AS minmax_qty,
    least(greatest(y, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) AS clipped_qty,
    avg(y) OVER (series ORDER BY t ROWS 3 PRECEDING) AS rolling_qty
FROM scaled
WINDOW series AS (PARTITION BY dealer_id, part_no)
