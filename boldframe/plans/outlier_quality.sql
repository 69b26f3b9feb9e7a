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
den_scans AS (
    SELECT DISTINCT sub AS subject, ses AS session, run_int AS run FROM catalog
    WHERE suffix = 'bold' AND space = 'MNI152NLin6Asym' AND res = '2' AND extension = '.nii.gz' AND "desc" = 'denoisedSmoothed' AND run IS NOT NULL AND sub IS NOT NULL AND ses IS NOT NULL AND run_int IS NOT NULL
),
shares AS (
    SELECT path, avg(CASE WHEN (NOT isfinite(framewise_displacement) AND NOT isinf(framewise_displacement)) THEN NULL ELSE framewise_displacement END) AS share FROM outl_frames GROUP BY path
),
oq AS (
    SELECT s.subject, s.session, s.run, CASE WHEN t.qc_path IS NOT NULL THEN sh.share END AS outlier_share
    FROM den_scans s LEFT JOIN outl_scan_table t USING (subject, session, run) LEFT JOIN shares sh ON sh.path = t.qc_path
)
SELECT subject, session, run, outlier_share, coalesce(outlier_share <= 0.5, false) AS passed FROM oq
