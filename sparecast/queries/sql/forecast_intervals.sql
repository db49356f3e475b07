SELECT dealer_id, part_no, model, week_end, forecast_qty, lower_qty, upper_qty FROM fold_forecasts WHERE fold = -1
