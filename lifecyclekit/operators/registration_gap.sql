-- First-time buyers and their revenue per month and kind of registration.
WITH sales AS (
    SELECT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
           CAST(total_price AS DECIMAL(18, 2)) + coalesce(fees, 0)::DECIMAL(18, 2) + coalesce(donation_amount, 0)::DECIMAL(18, 2) AS amount
    FROM transactions WHERE status = 'SUCCESS' AND customer_id IS NOT NULL
),
firsts AS (SELECT customer_id, min(month) AS first_month FROM sales GROUP BY customer_id),
signups AS (
    SELECT customer_id, CAST(date_trunc('month', min(system_created_at)) AS DATE) AS signup_month
    FROM users WHERE customer_id IS NOT NULL GROUP BY customer_id
),
matched AS (
    SELECT f.customer_id, f.first_month,
           CASE WHEN s.signup_month <= f.first_month THEN 'registered'
                WHEN s.signup_month > f.first_month THEN 'registered_later'
                WHEN EXISTS (SELECT 1 FROM users u WHERE lower(trim(u.customer_id, ' ')) = lower(trim(f.customer_id, ' '))) THEN 'id_differs'
                ELSE 'not_registered' END AS match
    FROM firsts f LEFT JOIN signups s USING (customer_id)
)
SELECT m.first_month AS first_purchase_month, m.match, count(DISTINCT m.customer_id) AS customers,
       CAST(coalesce(sum(s.amount), 0) AS DOUBLE) AS revenue
FROM matched m JOIN sales s ON s.customer_id = m.customer_id AND s.month = m.first_month
GROUP BY ALL
