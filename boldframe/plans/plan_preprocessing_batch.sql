WITH req AS (
    SELECT DISTINCT regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS subject FROM subject_requests
    WHERE regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') <> ''
),
conv AS (SELECT DISTINCT regexp_replace(subject_id, '[^A-Za-z0-9]', '', 'g') AS s FROM series_info),
out AS (
    SELECT DISTINCT regexp_extract(path, '^/archive/study01/derivatives/preproc/sub-([^/]*)/', 1) AS s FROM dataset_files
)
SELECT subject, CASE WHEN subject NOT IN (SELECT s FROM conv) THEN 'unknown'
                        WHEN subject IN (SELECT s FROM out WHERE s <> '') THEN 'exists' ELSE 'queued' END AS status FROM req
