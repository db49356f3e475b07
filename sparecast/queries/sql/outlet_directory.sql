SELECT outlet_id, outlet_name, count(DISTINCT dealer_id) AS dealer_count
FROM dealer_master
GROUP BY ALL
