-- Customers of each signup month who first bought within 0, 1, 2 and more months, by April 2026.
WITH signups AS (
    SELECT customer_id, CAST(date_trunc('month', min(system_created_at)) AS DATE) AS cohort_month
    FROM users WHERE customer_id IS NOT NULL AND system_created_at < TIMESTAMP '2026-04-01' GROUP BY customer_id
),
firsts AS (
    SELECT customer_id, CAST(date_trunc('month', min(created_at)) AS DATE) AS first_month
    FROM transactions WHERE status = 'SUCCESS' AND created_at < TIMESTAMP '2026-04-01' GROUP BY customer_id
),
steps AS (
    SELECT cohort_month, unnest(range(0, datediff('month', cohort_month, DATE '2026-03-01') + 1)) AS months_since
    FROM (SELECT DISTINCT cohort_month FROM signups)
)
SELECT cohort_month, CAST(months_since AS INT) AS months_since, count(*) AS cohort_size,
       count_if(f.first_month BETWEEN cohort_month AND cohort_month + to_months(CAST(months_since AS INT))) AS converted,
       round_even(count_if(f.first_month BETWEEN cohort_month AND cohort_month + to_months(CAST(months_since AS INT)))
                  / count(*) * 100 * 100, 0) / 100 AS conversion_pct
FROM steps JOIN signups USING (cohort_month) LEFT JOIN firsts f USING (customer_id)
GROUP BY cohort_month, months_since
