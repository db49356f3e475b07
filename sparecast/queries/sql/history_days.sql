-- The complete demand rows that forecasting learns from.
SELECT * FROM dated_demand
WHERE part_no IS NOT NULL AND order_qty IS NOT NULL AND order_date BETWEEN DATE '2022-01-01' AND DATE '2024-03-10'
