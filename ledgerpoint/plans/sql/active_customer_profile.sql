-- Purchase measures with name and salary for shoppers that have purchases.
WITH m AS (
  SELECT cust_id, count(*) AS num_trans, sum(total) AS total_sum,
         min(num_items) AS min_items
  FROM purchases WHERE cust_id IS NOT NULL GROUP BY cust_id
)
SELECT s.name, s.salary, m.num_trans, m.total_sum::DECIMAL(22,2) AS total_sum, m.min_items
FROM m JOIN shoppers s ON s.cust_id = m.cust_id
