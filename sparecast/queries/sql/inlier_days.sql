-- The history without outliers, with weeks and months.
SELECT d.*
FROM history_days d
JOIN demand_fences USING (dealer_id, part_no)
WHERE order_qty BETWEEN lower_fence AND upper_fence
