-- Per customer id seen in either table: country code, smallest and largest
-- single purchase total (0.00 when there is none).
WITH m AS (
  SELECT cust_id, min(total) AS min_total, max(total) AS max_total
  FROM purchases GROUP BY cust_id
)
SELECT coalesce(s.cust_id, m.cust_id) AS cust_id, s.country_code,
       coalesce(m.min_total, 0)::DECIMAL(12,2) AS min_total,
       coalesce(m.max_total, 0)::DECIMAL(12,2) AS max_total
FROM shoppers s FULL OUTER JOIN m ON s.cust_id = m.cust_id
