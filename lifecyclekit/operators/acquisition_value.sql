-- First-year revenue and repeat buyers by the platform of the first purchase, from a join of customers and their payments.
WITH paid AS (
    SELECT customer_id, created_at, CAST(date_trunc('month', created_at) AS DATE) AS month, coalesce(platform_label, 'Other') AS label,
           CAST(total_price AS DECIMAL(18, 2)) + coalesce(fees, 0)::DECIMAL(18, 2) + coalesce(donation_amount, 0)::DECIMAL(18, 2) AS amount
    FROM transactions LEFT JOIN platform_labels USING (marketplace_name) WHERE status = 'SUCCESS' AND customer_id IS NOT NULL
),
earliest AS (SELECT customer_id, min(created_at) AS created_at FROM paid GROUP BY customer_id),
customers AS (
    SELECT customer_id, min(label) AS platform_label, min(month) AS first_month FROM paid JOIN earliest USING (customer_id, created_at)
    GROUP BY customer_id HAVING min(month) BETWEEN DATE '2024-01-01' AND DATE '2025-04-01'
),
sums AS (
    SELECT c.platform_label, count(DISTINCT customer_id) AS customers,
           count(DISTINCT customer_id) FILTER (month > first_month) AS repeat_customers, coalesce(sum(amount), 0)::DOUBLE AS revenue
    FROM customers c JOIN paid USING (customer_id) WHERE month < first_month + INTERVAL 12 MONTH GROUP BY c.platform_label
)
SELECT platform_label, customers, repeat_customers, round_even(repeat_customers / customers * 100, 2) AS repeat_pct, revenue,
       round_even(revenue / customers, 0) AS revenue_per_customer FROM sums
