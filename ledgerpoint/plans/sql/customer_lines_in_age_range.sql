-- Customer-file lines whose third field is an integer from 20 to 50.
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
SELECT file_path, line_no, file_name, line FROM k
WHERE contains(file_name, 'customers.txt') AND CASE WHEN regexp_full_match(f[3], '-?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END BETWEEN 20 AND 50
