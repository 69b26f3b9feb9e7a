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
    WHERE h.on_grid AND c.n_promised = CAST(h.n_t AS BIGINT) * 210 AND (TRUE)
),
amap AS (
    SELECT DISTINCT atlas, voxel, CAST(label AS INTEGER) AS parcel FROM atlas_voxels WHERE atlas IN ('Coarse16') AND label > 0
),
means AS (
    SELECT v.path, a.atlas, v.t, a.parcel,
           CASE WHEN avg(CASE WHEN (NOT isfinite(v.value) AND NOT isinf(v.value)) THEN NULL ELSE v.value END) IS NULL
                  OR (NOT isfinite(avg(CASE WHEN (NOT isfinite(v.value) AND NOT isinf(v.value)) THEN NULL ELSE v.value END)) AND NOT isinf(avg(CASE WHEN (NOT isfinite(v.value) AND NOT isinf(v.value)) THEN NULL ELSE v.value END))) THEN 0.0
                ELSE avg(CASE WHEN (NOT isfinite(v.value) AND NOT isinf(v.value)) THEN NULL ELSE v.value END) END AS value
    FROM voxel_values v JOIN amap a USING (voxel)
    WHERE v.path IN (SELECT path FROM usable) AND (TRUE)
    GROUP BY v.path, a.atlas, v.t, a.parcel
)
SELECT m.path, CAST(m.t AS INTEGER) AS t, m.parcel, l.label, m.value
FROM means m LEFT JOIN (SELECT DISTINCT parcel_index, label FROM atlas_labels WHERE atlas = 'Coarse16') l ON l.parcel_index = m.parcel
