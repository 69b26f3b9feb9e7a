WITH h AS (SELECT path, dims FROM image_headers WHERE len(dims) = 4),
c AS (
    SELECT v.path, count(*) AS found_rows,
           count(DISTINCT (v.t, v.voxel)) FILTER (WHERE v.voxel BETWEEN 0 AND 209 AND v.t >= 0 AND v.t < h.dims[4]) AS promised
    FROM voxel_values v JOIN h USING (path) GROUP BY v.path
)
SELECT h.path, CAST(list_reduce(h.dims, lambda a, b: a * b) AS BIGINT) AS expected_rows,
       CAST(coalesce(c.found_rows, 0) AS BIGINT) AS found_rows,
       CASE WHEN NOT (h.dims[1] = 6 AND h.dims[2] = 7 AND h.dims[3] = 5) THEN 'off_grid'
            WHEN coalesce(c.found_rows, 0) = 0 THEN 'no_data'
            WHEN c.promised < CAST(h.dims[4] AS BIGINT) * 210 THEN 'truncated'
            ELSE 'ok' END AS status
FROM h LEFT JOIN c USING (path)
