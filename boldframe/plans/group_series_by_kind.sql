WITH series AS (
    SELECT DISTINCT ON (subject_id, viscode, seq) * FROM series_info
),
k AS (
    SELECT subject_id, viscode, seq, series_id,
           CASE WHEN strpos(series_description, 'MPRAGE') > 0 THEN 'T1w' ELSE 'bold' END AS kind FROM series
),
visits AS (SELECT DISTINCT subject_id, viscode FROM series),
kinds AS (SELECT unnest(['T1w', 'bold']) AS kind)
SELECT v.subject_id, v.viscode, kd.kind,
       coalesce((SELECT list(series_id ORDER BY seq) FROM k WHERE k.subject_id = v.subject_id AND k.viscode = v.viscode AND k.kind = kd.kind), []) AS series_ids
FROM visits v, kinds kd
