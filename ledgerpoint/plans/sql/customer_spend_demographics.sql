-- Per shopper: age, gender and total spend over its purchases.
SELECT s.cust_id, s.age, s.gender,
       coalesce((SELECT sum(p.total) FROM purchases p WHERE p.cust_id = s.cust_id), 0)::DECIMAL(22,2)
         AS total_spend
FROM shoppers s
