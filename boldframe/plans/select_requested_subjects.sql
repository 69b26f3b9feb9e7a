WITH subj AS (
    SELECT DISTINCT regexp_extract(path, '^/archive/study01/derivatives/preproc/(sub-[^/]*)/', 1) AS folder FROM dataset_files
),
available AS (
    SELECT DISTINCT regexp_extract(folder, '[^-]*$') AS label FROM subj WHERE folder <> ''
),
req AS (
    SELECT DISTINCT regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS subject FROM subject_requests
    WHERE regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') <> ''
)
SELECT subject, CASE WHEN subject IN (SELECT label FROM available) THEN 'selected' ELSE 'unknown' END AS status FROM req
