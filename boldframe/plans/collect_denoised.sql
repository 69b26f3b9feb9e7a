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
img_scans AS (
    SELECT sub AS subject, ses AS session, run_int AS run, max(path) AS path
    FROM catalog WHERE suffix = 'bold' AND space = 'MNI152NLin6Asym' AND res = '2' AND extension = '.nii.gz' AND "desc" = 'denoisedSmoothed' AND run IS NOT NULL AND sub IS NOT NULL AND ses IS NOT NULL AND run_int IS NOT NULL
    GROUP BY ALL
),
tab_scans AS (
    SELECT sub AS subject, ses AS session, run_int AS run, max(path) AS path
    FROM catalog WHERE seg = 'Coarse16' AND stat = 'mean' AND suffix = 'timeseries' AND extension = '.tsv'
      AND sub IS NOT NULL AND ses IS NOT NULL AND run_int IS NOT NULL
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
pt_lines AS (
    SELECT path, line_no, regexp_replace(line, '\r+$', '') AS line FROM tsv_lines
    WHERE suffix(path, '_timeseries.tsv') AND regexp_matches(regexp_extract(path, '[^/]*$'), '(^|_)seg-')
),
pt_values AS (
    SELECT path, CAST(line_no - 1 AS INTEGER) AS t, CAST(generate_subscripts(c, 1) AS INTEGER) AS parcel, unnest(c) AS cell
    FROM (SELECT path, line_no, string_split(line, chr(9)) AS c FROM pt_lines WHERE line_no > 0)
),
pt AS (
    SELECT path, t, parcel,
           CASE WHEN cell IN ('n/a', '') THEN 0.0 WHEN cell = 'inf' THEN 1.7976931348623157e308
                WHEN cell = '-inf' THEN -1.7976931348623157e308
                WHEN (NOT isfinite(TRY_CAST(cell AS DOUBLE)) AND NOT isinf(TRY_CAST(cell AS DOUBLE))) THEN 0.0
                ELSE greatest(least(TRY_CAST(cell AS DOUBLE), 1.7976931348623157e308), -1.7976931348623157e308) END AS value
    FROM pt_values
),
outl_lines AS (
    SELECT path, line_no, regexp_replace(line, '\r+$', '') AS line FROM tsv_lines WHERE suffix(path, '_outliers.tsv')
),
outl_header AS (
    SELECT path, string_split(line, chr(9)) AS h FROM outl_lines WHERE line_no = 0
),
outl_frames AS (
    SELECT b.path, CAST(b.line_no - 1 AS INTEGER) AS t,
        CASE WHEN b.c[list_position(h.h, 'framewise_displacement')] IS NULL OR b.c[list_position(h.h, 'framewise_displacement')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'framewise_displacement')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'framewise_displacement')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'framewise_displacement')] AS DOUBLE) END AS framewise_displacement,
        list_position(h.h, 'framewise_displacement') IS NOT NULL AS has_framewise_displacement
    FROM (SELECT path, line_no, string_split(line, chr(9)) AS c FROM outl_lines WHERE line_no > 0) b
    JOIN outl_header h USING (path)
),
outl_tables AS (
    SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS fname FROM outl_lines
),
outl_scan_table AS (
    SELECT CASE WHEN regexp_matches(fname, '(^|_)sub-') THEN regexp_extract(fname, '(?:^|_)sub-([^_.]*)', 1) END AS subject, CASE WHEN regexp_matches(fname, '(^|_)ses-') THEN regexp_extract(fname, '(?:^|_)ses-([^_.]*)', 1) END AS session,
           CASE WHEN regexp_full_match(CASE WHEN regexp_matches(fname, '(^|_)run-') THEN regexp_extract(fname, '(?:^|_)run-([^_.]*)', 1) END, '[0-9]+') THEN TRY_CAST(CASE WHEN regexp_matches(fname, '(^|_)run-') THEN regexp_extract(fname, '(?:^|_)run-([^_.]*)', 1) END AS INTEGER) END AS run,
           min(path) AS qc_path
    FROM outl_tables
    WHERE CASE WHEN regexp_matches(fname, '(^|_)task-') THEN regexp_extract(fname, '(?:^|_)task-([^_.]*)', 1) END = 'rest'
    GROUP BY ALL
    HAVING subject IS NOT NULL AND session IS NOT NULL AND run IS NOT NULL
),
shares AS (
    SELECT path, avg(CASE WHEN (NOT isfinite(framewise_displacement) AND NOT isinf(framewise_displacement)) THEN NULL ELSE framewise_displacement END) AS share FROM outl_frames GROUP BY path
),
passing AS (
    SELECT t.subject, t.session, t.run FROM outl_scan_table t JOIN shares s ON s.path = t.qc_path WHERE s.share <= 0.5
)
SELECT 'bold' AS product, s.subject, s.session, s.run, CAST(m.t AS INTEGER) AS t, m.parcel, m.value
FROM img_scans s JOIN passing USING (subject, session, run) JOIN means m ON m.path = s.path
UNION ALL
SELECT 'time', s.subject, s.session, s.run, p.t, p.parcel, p.value
FROM tab_scans s JOIN passing USING (subject, session, run) JOIN pt p ON p.path = s.path
