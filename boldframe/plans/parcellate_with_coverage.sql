WITH headers4 AS (
    SELECT path, dims, dims[1] = 6 AND dims[2] = 7 AND dims[3] = 5 AS on_grid, dims[4] AS n_t FROM image_headers WHERE len(dims) = 4
),
vox_counts AS (
    SELECT v.path, count(*) FILTER (WHERE v.voxel BETWEEN 0 AND 209 AND v.t >= 0 AND v.t < h.n_t) AS n_promised,
           count(*) AS found_rows
    FROM voxel_values v JOIN headers4 h USING (path) GROUP BY v.path
),
usable AS (
    SELECT h.path FROM headers4 h JOIN vox_counts c USING (path)
    WHERE h.on_grid AND c.n_promised = CAST(h.n_t AS BIGINT) * 210 AND (path LIKE '%desc-denoisedSmoothed%')
),
amap AS (
    SELECT DISTINCT atlas, voxel, CAST(label AS INTEGER) AS parcel FROM atlas_voxels WHERE atlas IN ('Coarse16', 'Fine32') AND label > 0
),
mask AS (
    SELECT path, voxel, bool_and(value IS NOT NULL AND NOT (NOT isfinite(value) AND NOT isinf(value)) AND NOT isinf(value)) AS in_mask
    FROM voxel_values WHERE path IN (SELECT path FROM usable) GROUP BY ALL
),
agg AS (
    SELECT v.path, a.atlas, v.t, a.parcel,
           count(*) FILTER (WHERE m.in_mask) / count(*) AS coverage,
           avg(v.value) FILTER (WHERE m.in_mask) AS mean
    FROM voxel_values v JOIN amap a USING (voxel) JOIN mask m USING (path, voxel)
    GROUP BY ALL
)
SELECT path, atlas, CAST(t AS INTEGER) AS t, parcel, coverage, CASE WHEN coverage > 0 AND coverage >= 0.0 THEN mean END AS value FROM agg
