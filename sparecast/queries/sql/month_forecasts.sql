-- Each run's saved forecasts for the weeks that end in its month.
SELECT dealer_id, part_no, week_end, month, predicted_qty
FROM load_saved_forecasts
JOIN backtest_runs USING (run)
WHERE strftime(week_end, '%Y-%m') = month
