-- Per file: kind, lines, malformed lines and repeated lines.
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
), c AS (
  SELECT *, CASE kind WHEN 'customers' THEN (len(f) = 6 AND t <> '' AND NOT starts_with(t, chr(65279)) AND CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END IS NOT NULL AND CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(f[5], '-?[0-9]+') THEN TRY_CAST(f[5] AS INTEGER) END IS NOT NULL AND CASE WHEN regexp_full_match(f[6], '-?[0-9]{1,10}(\.[0-9]{1,2})?') THEN TRY_CAST(f[6] AS DECIMAL(12,2)) END IS NOT NULL)
                   WHEN 'transactions' THEN (len(f) = 5 AND t <> '' AND NOT starts_with(t, chr(65279)) AND CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END IS NOT NULL AND CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END IS NOT NULL AND CASE WHEN regexp_full_match(f[3], '-?[0-9]{1,10}(\.[0-9]{1,2})?') THEN TRY_CAST(f[3] AS DECIMAL(12,2)) END IS NOT NULL AND CASE WHEN regexp_full_match(f[4], '-?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END IS NOT NULL)
                   WHEN 'points' THEN (len(f) = 2 AND t <> '' AND NOT starts_with(t, chr(65279)) AND CASE WHEN regexp_full_match(f[1], '-?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END IS NOT NULL AND CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END IS NOT NULL) END AS well_formed FROM k
)
SELECT file_path, any_value(file_name) AS file_name, any_value(kind) AS kind, count(*) AS lines,
       CASE WHEN any_value(kind) IS NOT NULL THEN count(*) FILTER (WHERE NOT well_formed) END AS malformed,
       count(*) - count(DISTINCT line) AS repeated_lines
FROM c GROUP BY file_path
