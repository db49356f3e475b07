WITH sold AS (
    SELECT part_no, week_end, sum(order_qty) AS y
    FROM dated_demand
    WHERE part_no IS NOT NULL AND order_qty IS NOT NULL AND order_date BETWEEN DATE '2020-09-07' AND DATE '2024-03-10'
    GROUP BY ALL
),
calendar AS (
    SELECT part_no, t, DATE '2020-09-06' + 7 * t AS week_end
    FROM (SELECT part_no, unnest(range(1, 184))::INTEGER AS t FROM (SELECT DISTINCT part_no FROM sold))
),
weeks AS (
    SELECT part_no, t, week_end, coalesce(y, 0) AS y FROM calendar LEFT JOIN sold USING (part_no, week_end)
),
parts AS (
    SELECT part_no, list(y ORDER BY t) AS ys, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.75) AS q3
    FROM weeks
    GROUP BY ALL
),
clipped AS (
    SELECT part_no, t, least(greatest(y, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) AS c
    FROM weeks
    JOIN parts USING (part_no)
),
residuals AS (
    SELECT *, sum(r * r) OVER (PARTITION BY part_no) AS squares
    FROM (
        SELECT part_no, t, c - regr_intercept(c, t) OVER part - t * regr_slope(c, t) OVER part AS r
        FROM clipped
        WINDOW part AS (PARTITION BY part_no)
    )
    QUALIFY squares >= 1e-9
),
correlations AS (
    SELECT part_no, later.t - earlier.t AS lag, sum(earlier.r * later.r) / any_value(later.squares) AS correlation
    FROM residuals AS earlier
    JOIN residuals AS later USING (part_no)
    WHERE later.t - earlier.t BETWEEN 1 AND 91
    GROUP BY ALL
),
periods AS (
    SELECT part_no, first(lag ORDER BY correlation DESC, lag) AS period
    FROM (SELECT * FROM correlations QUALIFY lag > min(lag) FILTER (correlation < 0) OVER (PARTITION BY part_no))
    WHERE correlation > 0.22
    GROUP BY ALL
),
trends AS (
    SELECT part_no, week_end, t, period, y, coalesce(period // 2, 26) AS reach,
        list_median(ys[greatest(t - reach, 1):t + reach]) AS trend_qty
    FROM weeks
    JOIN parts USING (part_no)
    LEFT JOIN periods USING (part_no)
)
SELECT part_no, week_end, period, y::BIGINT AS order_qty, trend_qty,
    if(period IS NULL, 0, median(y - trend_qty) OVER (PARTITION BY part_no, t % period)) AS seasonal_qty,
    y - trend_qty - seasonal_qty AS remainder_qty
FROM trends
