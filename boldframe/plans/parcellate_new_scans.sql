WITH files AS (
    SELECT DISTINCT path, size_bytes, modified_at FROM dataset_files
),
named AS (
    SELECT *, regexp_extract(path, '[^/]*$') AS fname FROM files
),
catalog AS (
    SELECT path, size_bytes, modified_at,
        CASE WHEN regexp_matches(fname, '(^|_)sub-') THEN regexp_extract(fname, '(?:^|_)sub-([^_.]*)', 1) END AS sub,
        CASE WHEN regexp_matches(fname, '(^|_)ses-') THEN regexp_extract(fname, '(?:^|_)ses-([^_.]*)', 1) END AS ses,
        CASE WHEN regexp_matches(fname, '(^|_)task-') THEN regexp_extract(fname, '(?:^|_)task-([^_.]*)', 1) END AS task,
        CASE WHEN regexp_matches(fname, '(^|_)run-') THEN regexp_extract(fname, '(?:^|_)run-([^_.]*)', 1) END AS run,
        CASE WHEN regexp_matches(fname, '(^|_)space-') THEN regexp_extract(fname, '(?:^|_)space-([^_.]*)', 1) END AS space,
        CASE WHEN regexp_matches(fname, '(^|_)res-') THEN regexp_extract(fname, '(?:^|_)res-([^_.]*)', 1) END AS res,
        CASE WHEN regexp_matches(fname, '(^|_)desc-') THEN regexp_extract(fname, '(?:^|_)desc-([^_.]*)', 1) END AS desc,
        CASE WHEN regexp_matches(fname, '(^|_)atlas-') THEN regexp_extract(fname, '(?:^|_)atlas-([^_.]*)', 1) END AS atlas,
        CASE WHEN regexp_matches(fname, '(^|_)seg-') THEN regexp_extract(fname, '(?:^|_)seg-([^_.]*)', 1) END AS seg,
        CASE WHEN regexp_matches(fname, '(^|_)stat-') THEN regexp_extract(fname, '(?:^|_)stat-([^_.]*)', 1) END AS stat,
        CASE WHEN regexp_full_match(CASE WHEN regexp_matches(fname, '(^|_)run-') THEN regexp_extract(fname, '(?:^|_)run-([^_.]*)', 1) END, '[0-9]+') THEN TRY_CAST(CASE WHEN regexp_matches(fname, '(^|_)run-') THEN regexp_extract(fname, '(?:^|_)run-([^_.]*)', 1) END AS INTEGER) END AS run_int,
        split_part(regexp_extract(fname, '[^_]*$'), '.', 1) AS suffix,
        CASE WHEN strpos(fname, '.') > 0 THEN substr(fname, strpos(fname, '.')) END AS extension
    FROM named
),
headers4 AS (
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
SELECT m.path, CAST(m.t AS INTEGER) AS t, m.parcel, m.value FROM means m
WHERE m.path IN (SELECT path FROM catalog WHERE suffix = 'bold' AND space = 'MNI152NLin6Asym' AND res = '2' AND extension = '.nii.gz' AND "desc" = 'preproc' AND run IS NOT NULL)
