-- Purchase rows per non-null customer id.
SELECT cust_id, count(*) AS num_trans
FROM purchases WHERE cust_id IS NOT NULL GROUP BY cust_id
