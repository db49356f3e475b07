SELECT dealer_id, part_no, model, week_end, raw_qty AS forecast_qty FROM fold_forecasts WHERE fold = -1
