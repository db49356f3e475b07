WITH checked AS (
    SELECT dealer_id,
        CASE
            WHEN coalesce(dealer_id, '') = '' THEN 'missing_dealer_id'
            WHEN coalesce(part_no, '') = '' THEN 'missing_part_no'
            WHEN origin IS NULL THEN 'bad_origin'
            WHEN week_end IS NULL THEN 'bad_week_end'
            WHEN typed.predicted_qty IS NULL THEN 'bad_predicted_qty'
            WHEN accepted.predicted_qty IS NULL THEN 'conflicting_values'
        END AS reason
    FROM typed_planner_rows typed
    LEFT JOIN load_planner_forecasts accepted USING (dealer_id, part_no, origin, week_end)
)
SELECT dealer_id, reason, count(*) AS row_count FROM checked WHERE reason IS NOT NULL GROUP BY ALL
