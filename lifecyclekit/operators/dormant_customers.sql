-- Registered customers who never bought, and buyers without a purchase in March 2026, as of April 2026.
WITH signups AS (
    SELECT customer_id, CAST(date_trunc('month', min(system_created_at)) AS DATE) AS signup_month
    FROM users WHERE customer_id IS NOT NULL AND system_created_at < TIMESTAMP '2026-04-01' GROUP BY customer_id
),
buyers AS (
    SELECT customer_id, CAST(date_trunc('month', min(created_at)) AS DATE) AS first_month,
           CAST(date_trunc('month', max(created_at)) AS DATE) AS last_month, count(*) AS n,
           coalesce(sum(CAST(total_price AS DECIMAL(18, 2)) + coalesce(fees, 0)::DECIMAL(18, 2)
                        + coalesce(donation_amount, 0)::DECIMAL(18, 2)), 0) AS revenue
    FROM transactions
    WHERE status = 'SUCCESS' AND customer_id IS NOT NULL AND created_at < TIMESTAMP '2026-04-01' GROUP BY customer_id
)
SELECT customer_id, 'never_bought' AS pool, signup_month, NULL AS first_purchase_month, NULL AS last_purchase_month,
       datediff('month', signup_month, DATE '2026-04-01') AS months_idle, 0.0 AS revenue, 0 AS transactions
FROM signups WHERE customer_id NOT IN (SELECT customer_id FROM buyers)
UNION ALL
SELECT customer_id, 'lapsed', signup_month, first_month, last_month, datediff('month', last_month, DATE '2026-04-01'),
       CAST(revenue AS DOUBLE), n
FROM buyers LEFT JOIN signups USING (customer_id) WHERE last_month < DATE '2026-03-01'
