-- Coordinates on more than one point row, with their copy count.
SELECT x, y, count(*) AS copies FROM plane_points GROUP BY x, y HAVING count(*) > 1
