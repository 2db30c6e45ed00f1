-- Sales of the report window whose raw platform or category has no label.
WITH sales AS (
    SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month,
           CAST(total_price AS DECIMAL(18, 2)) + coalesce(fees, 0)::DECIMAL(18, 2) + coalesce(donation_amount, 0)::DECIMAL(18, 2) AS amount
    FROM transactions WHERE status = 'SUCCESS' AND created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2026-04-01'
),
rows AS (
    SELECT 'platform' AS dimension, marketplace_name AS raw, customer_id, month, amount FROM sales
    WHERE marketplace_name IS NULL OR marketplace_name NOT IN (SELECT marketplace_name FROM platform_labels)
    UNION ALL
    SELECT 'category', transformed_category, customer_id, month, amount FROM sales LEFT JOIN products USING (variant_id)
    WHERE transformed_category IS NULL OR transformed_category NOT IN (SELECT transformed_category FROM category_labels)
)
SELECT dimension, raw, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue, count(*) AS transactions,
       count(DISTINCT customer_id) AS customers, min(month) AS first_month, max(month) AS last_month
FROM rows GROUP BY dimension, raw
