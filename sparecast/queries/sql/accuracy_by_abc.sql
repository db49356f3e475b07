SELECT dealer_id, month,
    avg(mape) FILTER (abc_class = 'A') AS a_mape,
    avg(mape) FILTER (abc_class = 'B') AS b_mape,
    avg(mape) FILTER (abc_class = 'C') AS c_mape,
    avg(smape) FILTER (abc_class = 'A') AS a_smape,
    avg(smape) FILTER (abc_class = 'B') AS b_smape,
    avg(smape) FILTER (abc_class = 'C') AS c_smape
FROM score_saved_forecasts
JOIN segment_parts USING (dealer_id, part_no)
GROUP BY ALL
