-- Shoppers tied for the fewest purchases, among ids occurring in purchases.
WITH c AS (
  SELECT cust_id, count(cust_id) AS num_trans FROM purchases GROUP BY cust_id
)
SELECT s.name, c.num_trans
FROM c JOIN shoppers s ON s.cust_id = c.cust_id
WHERE c.num_trans = (SELECT min(num_trans) FROM c)
