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
conf_lines AS (
    SELECT path, line_no FROM tsv_lines WHERE suffix(path, '_desc-confounds_timeseries.tsv')
),
outl_lines AS (
    SELECT path, line_no FROM tsv_lines WHERE suffix(path, '_outliers.tsv')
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
hf AS (SELECT path, CAST(dims[4] AS BIGINT) AS header_frames FROM image_headers WHERE len(dims) = 4),
vf AS (SELECT path, CAST(count(DISTINCT t) AS BIGINT) AS voxel_frames FROM voxel_values WHERE path IN (SELECT path FROM scans) GROUP BY path),
cf AS (SELECT c.subject, c.session, c.run, (SELECT count(*) FROM conf_lines l WHERE l.path = c.qc_path AND l.line_no > 0) AS confound_frames FROM conf_scan_table c),
of AS (SELECT o.subject, o.session, o.run, (SELECT count(*) FROM outl_lines l WHERE l.path = o.qc_path AND l.line_no > 0) AS outlier_frames FROM outl_scan_table o),
j AS (
    SELECT s.subject, s.session, s.run, s.path, hf.header_frames, vf.voxel_frames,
           CAST(cf.confound_frames AS BIGINT) AS confound_frames, CAST(of.outlier_frames AS BIGINT) AS outlier_frames
    FROM scans s LEFT JOIN hf USING (path) LEFT JOIN vf USING (path)
    LEFT JOIN cf USING (subject, session, run) LEFT JOIN of USING (subject, session, run)
)
SELECT *, len(list_distinct(list_filter([header_frames, voxel_frames, confound_frames, outlier_frames], lambda x: x IS NOT NULL))) <= 1 AS consistent FROM j
