SELECT dealer_id, grain, period, coalesce(sum(order_qty), 0) AS order_qty
FROM (
    SELECT dealer_id, 'day' AS grain, order_date AS period, order_qty FROM dated_demand
    UNION ALL
    SELECT dealer_id, 'week', week_end, order_qty FROM dated_demand WHERE order_date > DATE '2023-09-01'
    UNION ALL
    SELECT dealer_id, 'month', date_trunc('month', order_date)::DATE, order_qty
    FROM dated_demand
    WHERE order_date > DATE '2020-09-01'
)
GROUP BY ALL
