-- Per customer id seen in shoppers or purchases: name, salary, purchase
-- count, total spend (0.00 when none) and fewest items (0 when none).
WITH m AS (
  SELECT cust_id, count(*) AS num_trans, sum(total) AS total_sum,
         min(num_items) AS min_items
  FROM purchases GROUP BY cust_id
)
SELECT coalesce(s.cust_id, m.cust_id) AS cust_id, s.name, s.salary,
       coalesce(m.num_trans, 0)::BIGINT AS num_trans,
       coalesce(m.total_sum, 0)::DECIMAL(22,2) AS total_sum,
       coalesce(m.min_items, 0)::INTEGER AS min_items
FROM shoppers s FULL OUTER JOIN m ON s.cust_id = m.cust_id
