WITH differences AS (
    SELECT *, order_qty - forecast_qty AS raw_e, order_qty - lower_qty AS raw_l, order_qty - upper_qty AS raw_u,
        order_qty - coalesce(lag(order_qty) OVER steps, last_qty) AS da,
        forecast_qty - coalesce(lag(forecast_qty) OVER steps, last_qty) AS raw_df
    FROM fold_forecasts
    WHERE fold >= 0
    WINDOW steps AS (PARTITION BY dealer_id, part_no, fold, model ORDER BY week_end)
),
settled AS (
    SELECT *, if(abs(raw_e) <= 1e-9, 0, raw_e) AS e, if(abs(raw_l) <= 1e-9, 0, raw_l) AS l,
        if(abs(raw_u) <= 1e-9, 0, raw_u) AS u, if(abs(raw_df) <= 1e-9, 0, raw_df) AS df
    FROM differences
),
pooled AS (
    SELECT *, sqrt(avg(e * e) OVER (PARTITION BY dealer_id, part_no, fold, model)) AS series_rmse,
        abs(sum(e) OVER (PARTITION BY dealer_id, model, week_end)) AS dealer_miss
    FROM settled
)
SELECT dealer_id, model, avg(coalesce(200 * abs(e) / nullif(abs(order_qty) + abs(forecast_qty), 0), 0)) AS smape,
    avg(abs(e)) AS mae, avg(series_rmse) AS rmse, avg(abs(da - df)) AS made, avg(dealer_miss) AS mage,
    avg(if(e > 0, abs(e), ln(1 + abs(e)))) AS mle, avg(if(e < 0, abs(e), ln(1 + abs(e)))) AS imle,
    avg((greatest(0.15 * l, -0.85 * l) + greatest(0.85 * u, -0.15 * u)) / 2 / typical_change) AS spl,
    avg((l >= 0 AND u <= 0)::INTEGER) AS containment, avg((sign(da) = sign(df))::INTEGER) AS contour
FROM pooled
GROUP BY ALL
