-- Every point row with its nearest seed of set 2 (ties to the lowest id).
WITH s AS (SELECT centroid_id, cx, cy FROM seed_centroids WHERE seed_set = 2),
p AS (SELECT row_number() OVER () AS rid, x, y FROM plane_points),
d AS (
  SELECT p.rid, p.x, p.y, s.centroid_id, s.cx, s.cy,
         (p.x - s.cx) * (p.x - s.cx) + (p.y - s.cy) * (p.y - s.cy) AS dist2
  FROM p, s
)
SELECT x, y, arg_min(centroid_id, (dist2, centroid_id)) AS centroid_id,
       arg_min(cx, (dist2, centroid_id)) AS cx, arg_min(cy, (dist2, centroid_id)) AS cy,
       min(dist2) AS dist2
FROM d GROUP BY rid, x, y
