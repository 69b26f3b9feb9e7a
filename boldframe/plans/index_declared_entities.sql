WITH names AS (SELECT DISTINCT path, '_' || split_part(path, '/', -1) AS name FROM surface_files),
found AS (
    SELECT path, 'hemi' AS entity, nullif(regexp_extract(name, '_hemi-(L|R)', 1), '') AS value FROM names
    UNION ALL
    SELECT path, 'den', nullif(regexp_extract(name, '_den-([a-zA-Z0-9]+)', 1), '') FROM names
    UNION ALL
    SELECT path, 'cohort', CAST(TRY_CAST(nullif(regexp_extract(name, '_cohort-([0-9]+)', 1), '') AS BIGINT) AS VARCHAR) FROM names
)
SELECT path, entity, value FROM found WHERE value IS NOT NULL
