-- Outlier rows (fewer than 3 other rows within r) for r in 5, 10, 25, 50.
WITH w AS (SELECT x, y, count(*) AS copies FROM plane_points GROUP BY x, y),
radii AS (SELECT unnest([5, 10, 25, 50]) AS r),
c AS (
  SELECT radii.r, a.x, a.y, a.copies, sum(b.copies) - 1 AS neighbors
  FROM radii, w a JOIN w b
    ON b.x BETWEEN a.x - 50 AND a.x + 50
   AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 2500
  WHERE (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= radii.r * radii.r
  GROUP BY radii.r, a.x, a.y, a.copies
)
SELECT radii.r::BIGINT AS r, coalesce(sum(c.copies) FILTER (WHERE c.neighbors < 3), 0)::BIGINT AS outliers
FROM radii LEFT JOIN c ON c.r = radii.r
GROUP BY radii.r
