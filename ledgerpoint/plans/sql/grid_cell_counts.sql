-- Point rows per non-empty square cell of side 100 (floor division).
SELECT CAST(floor(x / 100) AS BIGINT) AS gx, CAST(floor(y / 100) AS BIGINT) AS gy, count(*) AS n
FROM plane_points GROUP BY 1, 2
