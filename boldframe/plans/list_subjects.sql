WITH subj AS (
    SELECT DISTINCT regexp_extract(path, '^/archive/study01/derivatives/preproc/(sub-[^/]*)/', 1) AS folder FROM dataset_files
),
available AS (
    SELECT DISTINCT regexp_extract(folder, '[^-]*$') AS label FROM subj WHERE folder <> ''
)
SELECT label, CAST(row_number() OVER (ORDER BY label COLLATE "C") AS INTEGER) AS rank FROM available
