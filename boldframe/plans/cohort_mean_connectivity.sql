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
scans AS (
    SELECT sub AS subject, ses AS session, run_int AS run, max(path) AS path
    FROM catalog WHERE suffix = 'bold' AND space = 'MNI152NLin6Asym' AND res = '2' AND extension = '.nii.gz' AND "desc" = 'preproc' AND sub IS NOT NULL AND ses IS NOT NULL AND run_int IS NOT NULL
    GROUP BY ALL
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
),
conf_lines AS (
    SELECT path, line_no, regexp_replace(line, '\r+$', '') AS line FROM tsv_lines WHERE suffix(path, '_desc-confounds_timeseries.tsv')
),
conf_header AS (
    SELECT path, string_split(line, chr(9)) AS h FROM conf_lines WHERE line_no = 0
),
conf_frames AS (
    SELECT b.path, CAST(b.line_no - 1 AS INTEGER) AS t,
        CASE WHEN b.c[list_position(h.h, 'framewise_displacement')] IS NULL OR b.c[list_position(h.h, 'framewise_displacement')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'framewise_displacement')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'framewise_displacement')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'framewise_displacement')] AS DOUBLE) END AS framewise_displacement,
        CASE WHEN b.c[list_position(h.h, 'dvars')] IS NULL OR b.c[list_position(h.h, 'dvars')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'dvars')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'dvars')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'dvars')] AS DOUBLE) END AS dvars,
        CASE WHEN b.c[list_position(h.h, 'trans_x')] IS NULL OR b.c[list_position(h.h, 'trans_x')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'trans_x')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'trans_x')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'trans_x')] AS DOUBLE) END AS trans_x,
        CASE WHEN b.c[list_position(h.h, 'trans_y')] IS NULL OR b.c[list_position(h.h, 'trans_y')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'trans_y')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'trans_y')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'trans_y')] AS DOUBLE) END AS trans_y,
        CASE WHEN b.c[list_position(h.h, 'trans_z')] IS NULL OR b.c[list_position(h.h, 'trans_z')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'trans_z')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'trans_z')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'trans_z')] AS DOUBLE) END AS trans_z,
        CASE WHEN b.c[list_position(h.h, 'rot_x')] IS NULL OR b.c[list_position(h.h, 'rot_x')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'rot_x')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'rot_x')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'rot_x')] AS DOUBLE) END AS rot_x,
        CASE WHEN b.c[list_position(h.h, 'rot_y')] IS NULL OR b.c[list_position(h.h, 'rot_y')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'rot_y')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'rot_y')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'rot_y')] AS DOUBLE) END AS rot_y,
        CASE WHEN b.c[list_position(h.h, 'rot_z')] IS NULL OR b.c[list_position(h.h, 'rot_z')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'rot_z')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'rot_z')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'rot_z')] AS DOUBLE) END AS rot_z,
        CASE WHEN b.c[list_position(h.h, 'white_matter')] IS NULL OR b.c[list_position(h.h, 'white_matter')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'white_matter')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'white_matter')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'white_matter')] AS DOUBLE) END AS white_matter,
        CASE WHEN b.c[list_position(h.h, 'csf')] IS NULL OR b.c[list_position(h.h, 'csf')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'csf')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'csf')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'csf')] AS DOUBLE) END AS csf,
        CASE WHEN b.c[list_position(h.h, 'global_signal')] IS NULL OR b.c[list_position(h.h, 'global_signal')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'global_signal')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'global_signal')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'global_signal')] AS DOUBLE) END AS global_signal,
        list_position(h.h, 'framewise_displacement') IS NOT NULL AS has_framewise_displacement,
        list_position(h.h, 'dvars') IS NOT NULL AS has_dvars,
        list_position(h.h, 'trans_x') IS NOT NULL AS has_trans_x,
        list_position(h.h, 'trans_y') IS NOT NULL AS has_trans_y,
        list_position(h.h, 'trans_z') IS NOT NULL AS has_trans_z,
        list_position(h.h, 'rot_x') IS NOT NULL AS has_rot_x,
        list_position(h.h, 'rot_y') IS NOT NULL AS has_rot_y,
        list_position(h.h, 'rot_z') IS NOT NULL AS has_rot_z,
        list_position(h.h, 'white_matter') IS NOT NULL AS has_white_matter,
        list_position(h.h, 'csf') IS NOT NULL AS has_csf,
        list_position(h.h, 'global_signal') IS NOT NULL AS has_global_signal
    FROM (SELECT path, line_no, string_split(line, chr(9)) AS c FROM conf_lines WHERE line_no > 0) b
    JOIN conf_header h USING (path)
),
conf_tables AS (
    SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS fname FROM conf_lines
),
conf_scan_table AS (
    SELECT CASE WHEN regexp_matches(fname, '(^|_)sub-') THEN regexp_extract(fname, '(?:^|_)sub-([^_.]*)', 1) END AS subject, CASE WHEN regexp_matches(fname, '(^|_)ses-') THEN regexp_extract(fname, '(?:^|_)ses-([^_.]*)', 1) END AS session,
           CASE WHEN regexp_full_match(CASE WHEN regexp_matches(fname, '(^|_)run-') THEN regexp_extract(fname, '(?:^|_)run-([^_.]*)', 1) END, '[0-9]+') THEN TRY_CAST(CASE WHEN regexp_matches(fname, '(^|_)run-') THEN regexp_extract(fname, '(?:^|_)run-([^_.]*)', 1) END AS INTEGER) END AS run,
           min(path) AS qc_path
    FROM conf_tables
    WHERE CASE WHEN regexp_matches(fname, '(^|_)task-') THEN regexp_extract(fname, '(?:^|_)task-([^_.]*)', 1) END = 'rest'
    GROUP BY ALL
    HAVING subject IS NOT NULL AND session IS NOT NULL AND run IS NOT NULL
),
table_stats AS (
    SELECT h.path,
           list_position(h.h, 'framewise_displacement') IS NOT NULL AND list_position(h.h, 'dvars') IS NOT NULL AS has_cols,
           (SELECT count(*) FROM conf_frames f WHERE f.path = h.path) AS n_frames,
           (SELECT count(*) FROM conf_frames f WHERE f.path = h.path
              AND (coalesce(f.framewise_displacement > 0.5 AND NOT (NOT isfinite(f.framewise_displacement) AND NOT isinf(f.framewise_displacement)), false)
                   OR coalesce(f.dvars > 50 AND NOT (NOT isfinite(f.dvars) AND NOT isinf(f.dvars)), false))) AS n_bad
    FROM conf_header h
),
passing AS (
    SELECT s.subject, s.session, s.run FROM scans s JOIN conf_scan_table t USING (subject, session, run) JOIN table_stats st ON st.path = t.qc_path
    WHERE st.has_cols AND st.n_frames > 0 AND 2 * st.n_bad <= st.n_frames
),
rows_ AS (
    SELECT s.subject, s.session, s.run, CAST(m.t AS INTEGER) AS t, m.parcel, m.value
    FROM scans s JOIN passing USING (subject, session, run) JOIN means m ON m.path = s.path
),
pairs AS (
    SELECT a.subject, a.session, a.run, a.parcel AS parcel_a, b.parcel AS parcel_b,
           CASE WHEN count(*) >= 2 AND var_samp(a.value) > 0 AND var_samp(b.value) > 0 THEN corr(a.value, b.value) END AS r
    FROM rows_ a JOIN rows_ b ON b.subject = a.subject AND b.session = a.session AND b.run = a.run AND b.t = a.t AND b.parcel > a.parcel
    GROUP BY ALL
)
SELECT parcel_a, parcel_b, avg(r) AS mean_r, CAST(count(r) AS BIGINT) AS n_scans FROM pairs GROUP BY ALL
