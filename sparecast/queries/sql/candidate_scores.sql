WITH losses AS (
    SELECT dealer_id, model, unnest(range(7)) AS kind, unnest([5, 2, 2, 0.5, 1, 3, 1]) AS weight,
        unnest([smape, mae, rmse, made, mage, spl, 1 - contour]) AS loss
    FROM candidate_metrics
),
scaled AS (
    SELECT *, if(loss > 1e-9, loss / min(loss) FILTER (loss > 1e-9) OVER (PARTITION BY dealer_id, kind), 0) AS ratio
    FROM losses
),
scores AS (SELECT dealer_id, model, sum(weight * ratio) + 0.05 AS score FROM scaled GROUP BY ALL)
SELECT *, (row_number() OVER (PARTITION BY dealer_id ORDER BY round(score, 6), model))::INTEGER AS position,
    position <= 4 AS shortlisted
FROM scores
