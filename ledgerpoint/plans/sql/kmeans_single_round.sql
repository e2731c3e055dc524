-- One k-means round from seed set 1: mean point and size per non-empty cluster.
WITH s AS (SELECT centroid_id, cx, cy FROM seed_centroids WHERE seed_set = 1),
p AS (SELECT row_number() OVER () AS rid, x, y FROM plane_points),
a AS (
  SELECT rid, any_value(x) AS x, any_value(y) AS y,
         arg_min(s.centroid_id, ((p.x - s.cx) * (p.x - s.cx) + (p.y - s.cy) * (p.y - s.cy), s.centroid_id)) AS centroid_id
  FROM p, s GROUP BY rid
)
SELECT centroid_id, CAST(sum(x) AS DOUBLE) / count(*) AS cx, CAST(sum(y) AS DOUBLE) / count(*) AS cy,
       count(*) AS n
FROM a GROUP BY centroid_id
