-- The months of 2023 to 2025 and their season factors.
SELECT day::DATE AS month,
       CASE month(day) WHEN 6 THEN 1.25 WHEN 7 THEN 1.30 WHEN 11 THEN 1.40 WHEN 12 THEN 1.60
            ELSE 1.00 END AS season_factor
FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) AS days(day)
