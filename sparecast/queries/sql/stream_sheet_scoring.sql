SELECT dealer_id, run, month, coalesce(cells, 0) AS forecast_rows, coalesce(scored_parts, 0) AS scored_parts,
    mean_mape, mean_smape
FROM named_sheets
JOIN backtest_runs USING (run)
LEFT JOIN (SELECT dealer_id, run, count(*) AS cells FROM load_saved_forecasts GROUP BY ALL) USING (dealer_id, run)
LEFT JOIN accuracy_by_month USING (dealer_id, month)
