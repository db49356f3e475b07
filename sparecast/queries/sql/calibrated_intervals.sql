WITH members AS (
    SELECT DISTINCT dealer_id, unnest(string_split(members, '+')) AS model FROM ensemble_forecast
),
misses AS (
    SELECT dealer_id, part_no, abs(any_value(order_qty) - avg(forecast_qty)) AS miss
    FROM fold_forecasts
    JOIN members USING (dealer_id, model)
    WHERE fold >= 0
    GROUP BY dealer_id, part_no, week_end
),
margins AS (
    SELECT dealer_id, part_no, count(*) AS n, list(miss ORDER BY miss)[(7 * (count(*) + 1) + 9) // 10] AS margin
    FROM misses
    GROUP BY ALL
),
limits AS (
    SELECT dealer_id, part_no, min(y) - 3 * stddev_pop(y) AS lowest, max(y) + 3 * stddev_pop(y) AS highest
    FROM training_weeks
    GROUP BY ALL
),
bounded AS (
    SELECT *, least(greatest(forecast_qty - margin, lowest), highest) AS low,
        least(greatest(forecast_qty + margin, lowest), highest) AS high,
        if(n IS NULL, lower_qty, if(low < 1e-6, 0, low)) AS new_lower,
        if(n IS NULL, upper_qty, if(high < 1e-9, 0, high)) AS new_upper
    FROM ensemble_forecast
    JOIN weekly_panel USING (dealer_id, part_no, week_end)
    JOIN limits USING (dealer_id, part_no)
    LEFT JOIN margins USING (dealer_id, part_no)
)
SELECT dealer_id, part_no, week_end, coalesce(n, 0)::INTEGER AS error_count, forecast_qty,
    new_lower AS lower_qty, new_upper AS upper_qty, order_qty,
    order_qty BETWEEN new_lower - 1e-6 AND new_upper + 1e-6 AS inside,
    order_qty BETWEEN bounded.lower_qty - 1e-6 AND bounded.upper_qty + 1e-6 AS was_inside
FROM bounded
