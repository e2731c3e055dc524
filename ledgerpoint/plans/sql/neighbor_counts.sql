-- Per distinct point: copies and other rows within distance 25.
WITH w AS (SELECT x, y, count(*) AS copies FROM plane_points GROUP BY x, y)
SELECT a.x, a.y, a.copies, sum(b.copies) - 1 AS neighbors
FROM w a JOIN w b
  ON b.x BETWEEN a.x - 25 AND a.x + 25
 AND (a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y) <= 625
GROUP BY a.x, a.y, a.copies
