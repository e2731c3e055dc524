SELECT a.centroid_id AS a_id, b.centroid_id AS b_id, count(p.x) AS points
FROM seed_centroids a
JOIN seed_centroids b ON b.seed_set = a.seed_set AND a.centroid_id < b.centroid_id
LEFT JOIN plane_points p
  ON p.x BETWEEN least(a.cx, b.cx) AND greatest(a.cx, b.cx)
 AND p.y BETWEEN least(a.cy, b.cy) AND greatest(a.cy, b.cy)
WHERE a.seed_set = 3
GROUP BY ALL
