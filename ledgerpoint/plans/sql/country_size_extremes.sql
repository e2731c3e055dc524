-- Country codes with at least 5000 or at most 2000 shoppers.
SELECT country_code, count(country_code) AS num_customers
FROM shoppers GROUP BY country_code
HAVING count(country_code) >= 5000 OR count(country_code) <= 2000
