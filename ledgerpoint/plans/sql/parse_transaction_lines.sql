-- Lenient typed load of every line of the transactions files.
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
)
SELECT file_path, line_no,
       CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS trans_id,
       CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS cust_id,
       CASE WHEN regexp_full_match(f[3], '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(f[3] AS DECIMAL(12,2)) END AS total,
       CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS num_items,
       nullif(f[5], '') AS description
FROM k WHERE kind = 'transactions'
