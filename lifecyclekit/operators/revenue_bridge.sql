-- The change of revenue between months by group of customers, from a self-join of customer-months.
WITH sales AS (
    SELECT customer_id, CAST(date_trunc('month', created_at) AS DATE) AS month,
           coalesce(sum(CAST(total_price AS DECIMAL(18, 2)) + coalesce(fees, 0)::DECIMAL(18, 2)
                        + coalesce(donation_amount, 0)::DECIMAL(18, 2)), 0) AS r
    FROM transactions WHERE status = 'SUCCESS' GROUP BY ALL
),
firsts AS (SELECT customer_id, min(month) AS first_month FROM sales WHERE customer_id IS NOT NULL GROUP BY customer_id),
months AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2026-03-01', INTERVAL 1 MONTH)) AS DATE) AS m),
pairs AS (
    SELECT m, customer_id, sum(r) FILTER (month = m) AS now, sum(r) FILTER (month < m) AS before
    FROM months JOIN sales ON month = m OR month = m - INTERVAL 1 MONTH GROUP BY m, customer_id
),
known AS (SELECT p.*, first_month, coalesce(now, 0) - coalesce(before, 0) AS change FROM pairs p LEFT JOIN firsts USING (customer_id))
SELECT m AS report_month, CAST(coalesce(sum(before), 0) AS DOUBLE) AS opening_revenue,
       CAST(coalesce(sum(change) FILTER (first_month = m), 0) AS DOUBLE) AS new_revenue,
       CAST(coalesce(sum(change) FILTER (first_month < m AND before IS NULL), 0) AS DOUBLE) AS reactivated_revenue,
       CAST(coalesce(sum(change) FILTER (customer_id IS NOT NULL AND now > before), 0) AS DOUBLE) AS expansion_revenue,
       CAST(coalesce(sum(change) FILTER (customer_id IS NOT NULL AND now < before), 0) AS DOUBLE) AS contraction_revenue,
       CAST(coalesce(sum(change) FILTER (customer_id IS NOT NULL AND now IS NULL), 0) AS DOUBLE) AS lost_revenue,
       CAST(coalesce(sum(change) FILTER (customer_id IS NULL), 0) AS DOUBLE) AS unattributed_change,
       CAST(coalesce(sum(now), 0) AS DOUBLE) AS closing_revenue
FROM months LEFT JOIN known USING (m) GROUP BY m
