SELECT * FROM daily_demand
