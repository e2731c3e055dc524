-- Point rows with fewer than 3 other rows within distance 25, once per copy.
WITH w AS (SELECT x, y, count(*) AS copies FROM plane_points GROUP BY x, y),
c AS (
  SELECT a.x, a.y, sum(b.copies) - 1 AS neighbors
  FROM w a JOIN w b
    ON b.x BETWEEN a.x - 25 AND a.x + 25
   AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 625
  GROUP BY a.x, a.y
)
SELECT p.x, p.y FROM plane_points p JOIN c ON c.x = p.x AND c.y = p.y WHERE c.neighbors < 3
