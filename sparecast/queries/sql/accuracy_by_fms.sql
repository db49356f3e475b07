SELECT dealer_id, month,
    avg(mape) FILTER (fms_class = 'F') AS f_mape,
    avg(mape) FILTER (fms_class = 'M') AS m_mape,
    avg(mape) FILTER (fms_class = 'S') AS s_mape,
    avg(smape) FILTER (fms_class = 'F') AS f_smape,
    avg(smape) FILTER (fms_class = 'M') AS m_smape,
    avg(smape) FILTER (fms_class = 'S') AS s_smape
FROM score_saved_forecasts
JOIN segment_parts USING (dealer_id, part_no)
GROUP BY ALL
