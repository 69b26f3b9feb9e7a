WITH subj AS (
    SELECT DISTINCT regexp_extract(path, '^/archive/study01/derivatives/preproc/(sub-[^/]*)/', 1) AS folder FROM dataset_files
),
available AS (
    SELECT DISTINCT regexp_extract(folder, '[^-]*$') AS label FROM subj WHERE folder <> ''
),
done AS (
    SELECT DISTINCT regexp_extract(path, '^/archive/study01/derivatives/denoise/sub-([^/]*)/', 1) AS label FROM dataset_files
)
SELECT label AS subject, CASE WHEN label IN (SELECT label FROM done WHERE label <> '') THEN 'done' ELSE 'pending' END AS status FROM available
