-- Pairs of category labels that the same customers buy, from a self-join.
WITH sales AS (
    SELECT * FROM transactions WHERE status = 'SUCCESS' AND customer_id IS NOT NULL
    AND created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2026-04-01'
),
bought AS (
    SELECT DISTINCT customer_id, category_label
    FROM sales JOIN products USING (variant_id) JOIN category_labels USING (transformed_category) WHERE category_label <> 'Other'
),
buyers AS (SELECT category_label, count(*) AS n FROM bought GROUP BY category_label),
pairs AS (
    SELECT a.category_label, b.category_label AS other_label, count(*) AS both_n
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.category_label <> b.category_label GROUP BY ALL
)
SELECT p.category_label, p.other_label, x.n AS customers, both_n AS both_customers,
       round_even(both_n / x.n * 100 * 100, 0) / 100 AS both_pct,
       both_n * (SELECT count(DISTINCT customer_id) FROM sales) / (x.n * y.n) AS lift
FROM pairs p JOIN buyers x ON x.category_label = p.category_label JOIN buyers y ON y.category_label = p.other_label
