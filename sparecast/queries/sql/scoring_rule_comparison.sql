WITH clean AS (SELECT dealer_id, part_no, week_end, sum(order_qty) AS clean_qty FROM inlier_days GROUP BY ALL),
raw AS (SELECT dealer_id, part_no, week_end, sum(order_qty) AS raw_qty FROM history_days GROUP BY ALL),
weeks AS (
    SELECT dealer_id, part_no, month, predicted_qty,
        unnest(['standard', 'whole_weeks', 'with_outliers', 'with_unsold']) AS rule,
        unnest([order_qty, clean_qty, raw_qty, coalesce(raw_qty, 0)]) AS actual
    FROM month_forecasts
    LEFT JOIN month_actuals USING (dealer_id, part_no, week_end, month)
    LEFT JOIN clean USING (dealer_id, part_no, week_end)
    LEFT JOIN raw USING (dealer_id, part_no, week_end)
),
parts AS (
    SELECT rule, dealer_id, part_no, month, sum(actual) AS a, sum(predicted_qty) AS f
    FROM weeks
    WHERE actual IS NOT NULL
    GROUP BY ALL
)
SELECT rule, dealer_id, month, count(*) AS scored_parts, sum(a) AS order_qty,
    avg(100 * abs(a - f) / nullif(abs(a), 0)) AS mean_mape,
    avg(200 * abs(a - f) / nullif(abs(a) + abs(f), 0)) AS mean_smape
FROM parts
GROUP BY ALL
