WITH errors AS (
    SELECT dealer_id, part_no, model, (max(fold) + 1)::INTEGER AS fold_count,
        avg(abs(order_qty - forecast_qty)) FILTER (fold >= 0) AS on_folds,
        avg(abs(order_qty - forecast_qty)) FILTER (fold = -1) AS on_holdout
    FROM fold_forecasts
    GROUP BY ALL
),
tied AS (
    SELECT * FROM errors
    QUALIFY coalesce(on_folds <= min(on_folds) OVER (PARTITION BY dealer_id, part_no) + 1e-9, model = 'last')
)
SELECT dealer_id, part_no, fold_count, model,
    if(on_folds < 1e-9, 0, on_folds) AS validation_mae, if(on_holdout < 1e-9, 0, on_holdout) AS holdout_mae
FROM tied
QUALIFY row_number() OVER (PARTITION BY dealer_id, part_no ORDER BY model) = 1
