-- Every candidate's raw and finished forecast for each validation fold of the latest run.
-- Fold -1 is the run itself, trained on all weeks through its origin.
WITH cuts AS (
    SELECT dealer_id, part_no, fold, n - 6 * (fold + 1) AS m
    FROM (SELECT dealer_id, part_no, n, unnest(range(-1, 11))::INTEGER AS fold FROM training_weeks WHERE t = 1)
    WHERE fold = -1 OR m >= 6
),
weeks AS (
    SELECT dealer_id, part_no, t, y, y - lag(y) OVER (PARTITION BY dealer_id, part_no ORDER BY t) AS dy
    FROM training_weeks
),
fits AS (
    SELECT dealer_id, part_no, fold, m, list(y ORDER BY t) AS ys,
        avg(y) FILTER (t > m - 13) AS recent_mean, median(y) FILTER (t > m - 13) AS recent_median,
        [avg(y) FILTER (t % 4 = 0), avg(y) FILTER (t % 4 = 1), avg(y) FILTER (t % 4 = 2), avg(y) FILTER (t % 4 = 3)]
            AS phase_means,
        regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept,
        least(coalesce(quantile_cont(dy, 0.15), 0), 0) AS down, greatest(coalesce(quantile_cont(dy, 0.85), 0), 0) AS up,
        min(y) - 3 * stddev_pop(y) AS lowest, max(y) + 3 * stddev_pop(y) AS highest,
        coalesce(nullif(avg(abs(dy)), 0), 1) AS typical_change
    FROM cuts
    JOIN weeks USING (dealer_id, part_no)
    WHERE t <= m
    GROUP BY dealer_id, part_no, fold, m
),
steps AS (
    SELECT * EXCLUDE (ys), ys[m] AS last_qty, ys[greatest(m - 3, 1):m] AS last_cycle,
        list_reduce(ys, lambda level, y: 0.3 * y + 0.7 * level) AS smoothed, unnest(range(1, 7))::INTEGER AS h
    FROM fits
),
raw AS (
    SELECT *, DATE '2024-01-28' + 7 * (h - 6 * (fold + 1)) AS week_end,
        CASE
            WHEN model = 'zero' THEN 0
            WHEN model = 'mean' AND m >= 13 THEN recent_mean
            WHEN model = 'median' AND m >= 13 THEN recent_median
            WHEN model = 'seasonal_naive' AND m >= 4 THEN last_cycle[1 + (h - 1) % 4]
            WHEN model = 'seasonal_mean' AND m >= 4 THEN phase_means[1 + (m + h) % 4]
            WHEN model = 'trend' AND m >= 2 THEN intercept + slope * (m + h)
            WHEN model = 'ses' THEN smoothed
            ELSE last_qty
        END AS f
    FROM (
        SELECT *, unnest(['zero', 'last', 'mean', 'median', 'seasonal_naive', 'seasonal_mean', 'trend', 'ses']) AS model
        FROM steps
    )
),
limited AS (
    SELECT *, least(greatest(f, lowest), highest) AS mid,
        least(greatest(f + sqrt(h) * down, lowest), highest) AS low,
        least(greatest(f + sqrt(h) * up, lowest), highest) AS high
    FROM raw
)
SELECT dealer_id, part_no, fold, model, week_end, last_qty, typical_change, order_qty,
    if(abs(f) <= 1e-9, 0, f) AS raw_qty, if(mid < 1e-9, 0, mid) AS forecast_qty,
    if(low < 1e-9, 0, low) AS lower_qty, if(high < 1e-9, 0, high) AS upper_qty
FROM limited
JOIN weekly_panel USING (dealer_id, part_no, week_end)
