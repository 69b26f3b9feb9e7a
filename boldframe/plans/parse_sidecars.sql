WITH d AS (SELECT path, regexp_replace(body, '^[\x{FEFF}\s]+', '') AS b FROM sidecar_docs),
j AS (SELECT path, CASE WHEN json_valid(b) THEN b::JSON END AS j FROM d)
SELECT path,
       TRY_CAST(json_extract_string(j, '$.RepetitionTime') AS DOUBLE) AS repetition_time,
       json_extract_string(j, '$.TaskName') AS task_name,
       json_extract_string(j, '$.Name') AS name,
       CASE WHEN json_type(j, '$.ReferencesAndLinks') = 'ARRAY' THEN CAST(json_extract(j, '$.ReferencesAndLinks') AS VARCHAR[])
            WHEN json_extract(j, '$.ReferencesAndLinks') IS NOT NULL THEN [json_extract_string(j, '$.ReferencesAndLinks')] END AS "references",
       CASE WHEN json_extract(j, '$.GeneratedBy') IS NOT NULL THEN
            list_transform(CAST(json_extract(j, '$.GeneratedBy') AS JSON[]), lambda g: json_extract_string(g, '$.Name')) END AS generated_by,
       CASE WHEN j IS NULL THEN 'bad_json' ELSE 'ok' END AS status
FROM j
