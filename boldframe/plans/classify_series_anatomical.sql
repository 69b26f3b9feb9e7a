WITH series AS (
    SELECT DISTINCT ON (subject_id, viscode, seq) * FROM series_info
),
k AS (SELECT subject_id, viscode, seq, CASE WHEN strpos(series_description, 'MPRAGE') > 0 THEN 'T1w' ELSE 'bold' END AS kind FROM series)
SELECT subject_id, viscode, seq, kind, CAST(row_number() OVER (PARTITION BY subject_id, viscode, kind ORDER BY seq) AS INTEGER) AS run FROM k
