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
    WHERE h.on_grid AND c.n_promised = CAST(h.n_t AS BIGINT) * 210 AND (regexp_extract(regexp_extract(path, '[^/]*$'), '(?:^|_)desc-([^_.]*)', 1) = 'preproc')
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
),
series AS (
    SELECT m.path, m.t, m.parcel, m.value, h.tr_seconds AS tr,
           CAST(count(*) OVER (PARTITION BY m.path, m.parcel) AS BIGINT) AS n,
           CAST(row_number() OVER (PARTITION BY m.path, m.parcel ORDER BY m.t) - 1 AS BIGINT) AS idx
    FROM means m JOIN image_headers h USING (path)
),
ks AS (
    SELECT DISTINCT path, n, tr, unnest(range(n)) AS k FROM series
),
band AS (
    SELECT path, k, n FROM ks WHERE least(k, n - k) / (n * tr) BETWEEN 0.009 AND 0.08
)
SELECT a.path, CAST(a.t AS INTEGER) AS t, a.parcel,
       sum(b.value * cos(2 * pi() * k.k * (a.idx - b.idx) / a.n)) / a.n AS value
FROM series a JOIN series b ON b.path = a.path AND b.parcel = a.parcel JOIN band k ON k.path = a.path
GROUP BY a.path, a.t, a.parcel, a.n
