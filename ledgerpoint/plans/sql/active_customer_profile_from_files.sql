-- Active customer profile over leniently parsed customers.txt and transactions.txt.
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
), cl AS (
  SELECT CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS cust_id, nullif(f[2], '') AS name, CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS age, nullif(f[4], '') AS gender, CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END AS country_code, CASE WHEN regexp_full_match(f[6], '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(f[6] AS DECIMAL(12,2)) END AS salary FROM k WHERE file_name = 'customers.txt'
), tl AS (
  SELECT CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS trans_id, CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS cust_id, CASE WHEN regexp_full_match(f[3], '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(f[3] AS DECIMAL(12,2)) END AS total, CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS num_items, nullif(f[5], '') AS description FROM k WHERE file_name = 'transactions.txt'
), m AS (
  SELECT cust_id, count(*) AS num_trans, sum(total) AS total_sum, min(num_items) AS min_items
  FROM tl WHERE cust_id IS NOT NULL GROUP BY cust_id
)
SELECT s.name, s.salary, m.num_trans, m.total_sum::DECIMAL(22,2) AS total_sum, m.min_items
FROM m JOIN cl s ON s.cust_id = m.cust_id
