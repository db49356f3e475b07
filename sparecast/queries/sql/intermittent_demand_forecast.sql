-- The smoothing is unrolled: each demand weighs 0.1 (the first: 1), times 0.9 for every demand after it.
WITH weeks AS (
    SELECT *, row_number() OVER (PARTITION BY dealer_id, part_no ORDER BY week_end) AS week
    FROM weekly_panel_zero_fill
    WHERE week_end <= DATE '2024-01-28'
), demands AS (
    SELECT dealer_id, part_no, order_qty::HUGEINT AS units, week - lag(week, 1, 0) OVER in_turn AS gap,
        if(row_number() OVER in_turn = 1, 1, 0.1)
            * pow(0.9, count(*) OVER (PARTITION BY dealer_id, part_no) - row_number() OVER in_turn) AS weight
    FROM weeks
    WHERE order_qty > 0
    WINDOW in_turn AS (PARTITION BY dealer_id, part_no ORDER BY week)
), traits AS (
    SELECT dealer_id, part_no, count(units) AS k, sum(weight * units) / sum(weight * gap) AS rate,
        100 * any_value(n) >= 132 * count(units) AS rare,
        100 * (count(units) * sum(units * units) - sum(units) * sum(units)) >= 49 * sum(units) * sum(units) AS uneven
    FROM (SELECT dealer_id, part_no, count(*) AS n FROM weeks GROUP BY ALL)
    LEFT JOIN demands USING (dealer_id, part_no)
    GROUP BY ALL
), rates AS (
    SELECT dealer_id, part_no, k::INTEGER AS demand_weeks,
        CASE WHEN k = 0 THEN 'none' WHEN rare AND uneven THEN 'lumpy' WHEN rare THEN 'intermittent'
            WHEN uneven THEN 'erratic' ELSE 'smooth' END AS pattern,
        coalesce(rate * if(rare OR uneven, 0.95, 1), 0) AS forecast_qty
    FROM traits
)
SELECT dealer_id, part_no, demand_weeks, pattern, forecast_qty, avg(abs(order_qty - forecast_qty)) AS holdout_mae
FROM rates
JOIN weekly_panel_zero_fill USING (dealer_id, part_no)
WHERE week_end > DATE '2024-01-28'
GROUP BY ALL
