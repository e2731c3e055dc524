-- Purchase rows whose non-null customer id matches no shopper.
SELECT p.* FROM purchases p
WHERE p.cust_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.cust_id = p.cust_id)
