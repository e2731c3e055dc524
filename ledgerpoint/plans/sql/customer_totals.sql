-- Per customer id seen in shoppers or purchases: name, count, total spend.
WITH m AS (
  SELECT cust_id, count(*) AS num_trans, sum(total) AS total_sum
  FROM purchases GROUP BY cust_id
)
SELECT coalesce(s.cust_id, m.cust_id) AS cust_id, s.name,
       coalesce(m.num_trans, 0)::BIGINT AS num_trans,
       coalesce(m.total_sum, 0)::DECIMAL(22,2) AS total_sum
FROM shoppers s FULL OUTER JOIN m ON s.cust_id = m.cust_id
