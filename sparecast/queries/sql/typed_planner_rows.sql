-- The planner's rows with their dates and numbers read; a cell that does not conform is null.
SELECT dealer_id, part_no,
    if(regexp_full_match(origin, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}'),
        try_strptime(replace(origin, '-', ''), '%Y%m%d')::DATE, NULL) AS origin,
    if(regexp_full_match(week_end, '[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}'),
        try_strptime(replace(week_end, '-', ''), '%Y%m%d')::DATE, NULL) AS week_end,
    try_cast(regexp_extract(predicted_qty, '^-?[0-9]{1,15}(\.[0-9]+)?$') AS DOUBLE) AS predicted_qty,
    try_cast(regexp_extract(lower_qty, '^-?[0-9]{1,15}(\.[0-9]+)?$') AS DOUBLE) AS lower_qty,
    try_cast(regexp_extract(upper_qty, '^-?[0-9]{1,15}(\.[0-9]+)?$') AS DOUBLE) AS upper_qty
FROM planner_forecasts
