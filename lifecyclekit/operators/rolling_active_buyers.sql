-- Distinct buyers of the last 1, 7 and 30 days, by pairing each day with every purchase of its last 30 days.
WITH bought AS (
    SELECT DISTINCT customer_id, CAST(created_at AS DATE) AS on_day FROM transactions
    WHERE status = 'SUCCESS' AND customer_id IS NOT NULL
),
days AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS day),
counts AS (
    SELECT day, count(DISTINCT customer_id) FILTER (on_day = day) AS active_1d,
           count(DISTINCT customer_id) FILTER (on_day > day - 7) AS active_7d, count(DISTINCT customer_id) AS active_30d
    FROM days LEFT JOIN bought ON on_day <= day AND on_day > day - 30 GROUP BY day
)
SELECT *, CASE WHEN active_30d > 0 THEN round_even(active_1d / active_30d * 100, 2) END AS stickiness_pct FROM counts
