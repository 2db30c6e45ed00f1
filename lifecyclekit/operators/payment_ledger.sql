-- One row per payment, without copies, superseded pending rows and contradictory payments.
WITH rows AS (SELECT DISTINCT * FROM transactions),
finals AS (SELECT DISTINCT transaction_id FROM rows WHERE status <> 'PENDING'),
kept AS (
    SELECT * FROM rows
    WHERE status <> 'PENDING' OR transaction_id NOT IN (SELECT transaction_id FROM finals)
)
SELECT * FROM kept
WHERE transaction_id IN (SELECT transaction_id FROM kept GROUP BY transaction_id HAVING count(*) = 1)
