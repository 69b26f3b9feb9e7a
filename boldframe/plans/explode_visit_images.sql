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
)
SELECT * FROM visit_images
