-- Latest parsed age per customer id over all customer files.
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
), pc AS (
  SELECT file_path, line_no,
       CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS cust_id,
       nullif(f[2], '') AS name,
       CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS age,
       nullif(f[4], '') AS gender,
       CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS country_code,
       CASE WHEN regexp_full_match(f[6], '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(f[6] AS DECIMAL(12,2)) END AS salary
  FROM k WHERE kind = 'customers'
)
SELECT cust_id, arg_max(age, (file_path, line_no)) AS age FROM pc WHERE cust_id IS NOT NULL GROUP BY cust_id
