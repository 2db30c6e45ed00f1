-- What follows a failed payment, from the order of all instants at which a customer tries to pay.
WITH attempts AS (
    SELECT *, CAST(total_price AS DECIMAL(18, 2)) + coalesce(fees, 0)::DECIMAL(18, 2) + coalesce(donation_amount, 0)::DECIMAL(18, 2) AS amount
    FROM transactions WHERE status IN ('SUCCESS', 'FAILED') AND customer_id IS NOT NULL
),
instants AS (SELECT customer_id, created_at, bool_or(status = 'SUCCESS') AS paid FROM attempts GROUP BY ALL),
followed AS (
    SELECT customer_id, created_at, lead(created_at) OVER own AS next_at, lead(paid) OVER own AS next_paid
    FROM instants WINDOW own AS (PARTITION BY customer_id ORDER BY created_at)
)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS report_month, coalesce(platform_label, 'Other') AS platform_label,
       CASE WHEN next_at IS NULL OR next_at > created_at + INTERVAL 24 HOUR THEN 'given_up'
            WHEN next_paid THEN 'recovered' ELSE 'failed_again' END AS outcome,
       count(*) AS failed_attempts, count(DISTINCT customer_id) AS customers, coalesce(sum(amount), 0)::DOUBLE AS amount
FROM attempts JOIN followed USING (customer_id, created_at) LEFT JOIN platform_labels USING (marketplace_name)
WHERE status = 'FAILED' AND created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2026-04-01' GROUP BY ALL
