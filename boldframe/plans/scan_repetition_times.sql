WITH s AS (
    SELECT path, TRY_CAST(json_extract_string(regexp_replace(body, '^[\x{FEFF}\s]+', ''), '$.RepetitionTime') AS DOUBLE) AS tr
    FROM sidecar_docs WHERE json_valid(regexp_replace(body, '^[\x{FEFF}\s]+', ''))
)
SELECT h.path, h.tr_seconds AS tr_header, s.tr AS tr_sidecar, coalesce(abs(h.tr_seconds - s.tr) <= 1e-6, false) AS agree
FROM image_headers h LEFT JOIN s ON s.path = regexp_replace(h.path, '\.nii\.gz$', '.json')
WHERE len(h.dims) = 4
