SELECT dealer_id, month, count(*) AS scored_parts, avg(mape) AS mean_mape, avg(smape) AS mean_smape
FROM score_saved_forecasts
GROUP BY ALL
