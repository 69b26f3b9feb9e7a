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
)
SELECT * FROM catalog
