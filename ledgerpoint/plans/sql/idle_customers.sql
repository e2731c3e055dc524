-- Shoppers with no purchase at all.
SELECT s.* FROM shoppers s
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.cust_id = s.cust_id)
