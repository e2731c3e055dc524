-- Min, max and mean per-shopper spend by age band and exact gender text.
WITH spend AS (
  SELECT s.cust_id, s.age, s.gender, coalesce(sum(p.total), 0) AS total_spend
  FROM shoppers s LEFT JOIN purchases p ON p.cust_id = s.cust_id
  GROUP BY s.cust_id, s.age, s.gender
), banded AS (
  SELECT CASE WHEN age BETWEEN 10 AND 19 THEN '[10,20)'
              WHEN age BETWEEN 20 AND 29 THEN '[20,30)'
              WHEN age BETWEEN 30 AND 39 THEN '[30,40)'
              WHEN age BETWEEN 40 AND 49 THEN '[40,50)'
              WHEN age BETWEEN 50 AND 59 THEN '[50,60)'
              WHEN age BETWEEN 60 AND 70 THEN '[60,70]'
              ELSE '' END AS age_group,
         gender, total_spend
  FROM spend
)
SELECT age_group, gender,
       min(total_spend)::DECIMAL(22,2) AS min_total,
       max(total_spend)::DECIMAL(22,2) AS max_total,
       CAST(sum(total_spend) AS DOUBLE) / count(*) AS avg_total
FROM banded GROUP BY age_group, gender
