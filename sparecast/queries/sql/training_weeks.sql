-- The panel through the latest origin, each week numbered t of n and with its series' quartiles.
SELECT dealer_id, part_no, week_end, order_qty::DOUBLE AS y,
    row_number() OVER (series ORDER BY week_end) AS t, count(*) OVER series AS n,
    quantile_cont(order_qty::DOUBLE, 0.25) OVER series AS q1, quantile_cont(order_qty::DOUBLE, 0.75) OVER series AS q3
FROM weekly_panel
WHERE week_end <= DATE '2024-01-28'
WINDOW series AS (PARTITION BY dealer_id, part_no)
