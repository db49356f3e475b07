SELECT * FROM (SELECT DISTINCT * FROM typed_planner_rows)
WHERE dealer_id <> '' AND part_no <> '' AND origin IS NOT NULL AND week_end IS NOT NULL AND predicted_qty IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY dealer_id, part_no, origin, week_end) = 1
