-- The three backtest runs: last training week, weeks ahead, and the month scored.
SELECT * FROM (
    VALUES ('M1', DATE '2023-11-26', 15, '2023-12'), ('M2', DATE '2023-12-31', 10, '2024-01'),
        ('M3', DATE '2024-01-28', 6, '2024-02')
) AS runs (run, origin, horizon, month)
