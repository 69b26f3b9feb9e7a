WITH pt_lines AS (
    SELECT path, line_no, regexp_replace(line, '\r+$', '') AS line FROM tsv_lines
    WHERE suffix(path, '_timeseries.tsv') AND regexp_matches(regexp_extract(path, '[^/]*$'), '(^|_)seg-')
),
pt_values AS (
    SELECT path, CAST(line_no - 1 AS INTEGER) AS t, CAST(generate_subscripts(c, 1) AS INTEGER) AS parcel, unnest(c) AS cell
    FROM (SELECT path, line_no, string_split(line, chr(9)) AS c FROM pt_lines WHERE line_no > 0)
),
pt AS (
    SELECT path, t, parcel,
           CASE WHEN cell IN ('n/a', '') THEN 0.0 WHEN cell = 'inf' THEN 1.7976931348623157e308
                WHEN cell = '-inf' THEN -1.7976931348623157e308
                WHEN (NOT isfinite(TRY_CAST(cell AS DOUBLE)) AND NOT isinf(TRY_CAST(cell AS DOUBLE))) THEN 0.0
                ELSE greatest(least(TRY_CAST(cell AS DOUBLE), 1.7976931348623157e308), -1.7976931348623157e308) END AS value
    FROM pt_values
)
SELECT path, t, parcel, value FROM pt
