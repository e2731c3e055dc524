-- Whole shopper rows with age in the closed range [20, 50].
SELECT cust_id, name, age, gender, country_code, salary
FROM shoppers
WHERE age BETWEEN 20 AND 50
