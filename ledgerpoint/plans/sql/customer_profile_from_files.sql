-- Customer profile over well-formed landing lines.
WITH l AS (
  SELECT file_path, line_no, line,
         regexp_extract(file_path, '[^/]*$') AS file_name,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS t
  FROM landing_lines
), k AS (
  SELECT *,
         CASE WHEN contains(file_name, 'customers.txt') THEN 'customers'
              WHEN contains(file_name, 'transactions.txt') THEN 'transactions'
              WHEN contains(file_name, 'points.txt') THEN 'points' END AS kind,
         string_split(t, ',') AS f
  FROM l
), wc AS (
  SELECT file_path, line_no,
       CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS cust_id,
       f[2] AS name,
       CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS age,
       f[4] AS gender,
       CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS country_code,
       CASE WHEN regexp_full_match(f[6], '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(f[6] AS DECIMAL(12,2)) END AS salary
  FROM k WHERE kind = 'customers' AND (len(f) = 6 AND t <> '' AND NOT starts_with(t, chr(65279)) AND CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END IS NOT NULL AND CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(f[6], '-?[0-9]{1,10}(\.[0-9]{1,2})?') THEN TRY_CAST(f[6] AS DECIMAL(12,2)) END IS NOT NULL)
), shoppers_f AS (
  SELECT cust_id,
         arg_max(name, (file_path, line_no)) AS name,
         arg_max(age, (file_path, line_no)) AS age,
         arg_max(gender, (file_path, line_no)) AS gender,
         arg_max(country_code, (file_path, line_no)) AS country_code,
         arg_max(salary, (file_path, line_no)) AS salary
  FROM wc GROUP BY cust_id
), purchases_f AS (
  SELECT CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS trans_id, CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS cust_id, CASE WHEN regexp_full_match(f[3], '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(f[3] AS DECIMAL(12,2)) END AS total, CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS num_items, f[5] AS description
  FROM k WHERE kind = 'transactions' AND (len(f) = 5 AND t <> '' AND NOT starts_with(t, chr(65279)) AND CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END IS NOT NULL AND CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END IS NOT NULL AND CASE WHEN regexp_full_match(f[3], '-?[0-9]{1,10}(\.[0-9]{1,2})?') THEN TRY_CAST(f[3] AS DECIMAL(12,2)) END IS NOT NULL AND CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END IS NOT NULL)
), m AS (
  SELECT cust_id, count(*) AS num_trans, sum(total) AS total_sum, min(num_items) AS min_items
  FROM purchases_f GROUP BY cust_id
)
SELECT coalesce(s.cust_id, m.cust_id) AS cust_id, s.name, s.salary,
       coalesce(m.num_trans, 0)::BIGINT AS num_trans, coalesce(m.total_sum, 0)::DECIMAL(22,2) AS total_sum,
       coalesce(m.min_items, 0)::INTEGER AS min_items
FROM shoppers_f s FULL OUTER JOIN m ON s.cust_id = m.cust_id
