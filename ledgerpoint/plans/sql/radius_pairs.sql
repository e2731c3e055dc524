-- Ordered pairs of different distinct points within distance 10.
WITH w AS (SELECT DISTINCT x, y FROM plane_points)
SELECT a.x, a.y, b.x AS nx, b.y AS ny,
       (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) AS dist2
FROM w a JOIN w b
  ON b.x BETWEEN a.x - 10 AND a.x + 10
 AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 100
 AND (a.x <> b.x OR a.y <> b.y)
