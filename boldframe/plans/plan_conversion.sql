WITH m AS (
    SELECT regexp_replace(subject_id, '^\s+|\s+$', '', 'g') AS subject_id,
           regexp_replace(viscode, '^\s+|\s+$', '', 'g') AS viscode,
           CASE WHEN regexp_matches(fmri_images, '^\s*(\[\s*((-?[0-9]+|''[^'',]*''|"[^",]*")\s*(,\s*(-?[0-9]+|''[^'',]*''|"[^",]*")\s*)*,?\s*)?\]|\(\s*((-?[0-9]+|''[^'',]*''|"[^",]*")\s*(,\s*(-?[0-9]+|''[^'',]*''|"[^",]*")\s*)*,?\s*)?\))\s*$') THEN list_filter(list_transform(string_split(regexp_replace(regexp_replace(fmri_images, '^\s*[\[(]', ''), '[\])]\s*$', ''), ','), lambda s: regexp_replace(s, '[\s''"]', '', 'g')), lambda s: s <> '') END AS fmri_images,
           CASE WHEN regexp_matches(mri_images, '^\s*(\[\s*((-?[0-9]+|''[^'',]*''|"[^",]*")\s*(,\s*(-?[0-9]+|''[^'',]*''|"[^",]*")\s*)*,?\s*)?\]|\(\s*((-?[0-9]+|''[^'',]*''|"[^",]*")\s*(,\s*(-?[0-9]+|''[^'',]*''|"[^",]*")\s*)*,?\s*)?\))\s*$') THEN list_filter(list_transform(string_split(regexp_replace(regexp_replace(mri_images, '^\s*[\[(]', ''), '[\])]\s*$', ''), ','), lambda s: regexp_replace(s, '[\s''"]', '', 'g')), lambda s: s <> '') END AS mri_images
    FROM visit_manifest
),
parsed AS (
    SELECT *, CASE WHEN coalesce(subject_id, '') = '' THEN 'blank_subject'
                   WHEN count(*) OVER (PARTITION BY subject_id, viscode) > 1 THEN 'duplicate_key'
                   WHEN fmri_images IS NULL OR mri_images IS NULL THEN 'bad_list'
                   ELSE 'ok' END AS status
    FROM m
),
imgs AS (
    SELECT subject_id, viscode, list_distinct_ordered AS ids FROM (
        SELECT subject_id, viscode,
               list_filter(fmri_images || mri_images, lambda x, i: list_position(fmri_images || mri_images, x) = i) AS list_distinct_ordered
        FROM parsed WHERE status = 'ok')
),
visit_images AS (
    SELECT subject_id, viscode, CAST(generate_subscripts(ids, 1) - 1 AS INTEGER) AS pos, unnest(ids) AS image_id FROM imgs
),
dirs AS (
    SELECT regexp_extract(path, '^(/archive/study01/raw/[^/]+/[^/]+/[^/]+/I([0-9]+))/[^/]+$', 1) AS dir,
           regexp_extract(path, '^(/archive/study01/raw/[^/]+/[^/]+/[^/]+/I([0-9]+))/[^/]+$', 2) AS image_id,
           path
    FROM dataset_files
),
image_dirs AS (
    SELECT dir, image_id, CAST(count(DISTINCT path) AS BIGINT) AS n_files FROM dirs WHERE dir <> '' GROUP BY ALL
),
bound AS (
    SELECT v.subject_id, v.viscode, v.image_id, min(d.dir) AS source_dir,
           '/data/' || v.subject_id || '/' || v.viscode || '/I' || v.image_id AS target
    FROM visit_images v LEFT JOIN image_dirs d USING (image_id) GROUP BY ALL
),
bindings AS (
    SELECT *, bool_and(source_dir IS NOT NULL) OVER (PARTITION BY subject_id, viscode) AS visit_complete FROM bound
),
series AS (
    SELECT DISTINCT ON (subject_id, viscode, seq) * FROM series_info
),
planned AS (
    SELECT subject_id, viscode FROM parsed WHERE status = 'ok'
    EXCEPT
    SELECT subject_id, viscode FROM bindings WHERE NOT visit_complete
),
k AS (
    SELECT s.subject_id, s.viscode, s.seq, s.series_id,
           CASE WHEN strpos(s.series_description, 'MPRAGE') > 0 THEN 'T1w' ELSE 'bold' END AS kind
    FROM series s JOIN planned p USING (subject_id, viscode)
),
r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY subject_id, viscode, kind ORDER BY seq) AS INTEGER) AS run FROM k
)
SELECT subject_id, viscode, seq, series_id, kind, run,
       CASE WHEN kind = 'T1w'
            THEN 'sub-' || regexp_replace(subject_id, '[^A-Za-z0-9]', '', 'g') || '/ses-' || viscode || '/anat/sub-'
                 || regexp_replace(subject_id, '[^A-Za-z0-9]', '', 'g') || '_ses-' || viscode || '_run-' || lpad(CAST(run AS VARCHAR), 3, '0') || '_T1w.nii.gz'
            ELSE 'sub-' || regexp_replace(subject_id, '[^A-Za-z0-9]', '', 'g') || '/ses-' || viscode || '/func/sub-'
                 || regexp_replace(subject_id, '[^A-Za-z0-9]', '', 'g') || '_ses-' || viscode || '_task-rest_run-' || lpad(CAST(run AS VARCHAR), 3, '0') || '_bold.nii.gz'
       END AS target
FROM r
