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
),
outl_lines AS (
    SELECT path, line_no, regexp_replace(line, '\r+$', '') AS line FROM tsv_lines WHERE suffix(path, '_outliers.tsv')
),
outl_header AS (
    SELECT path, string_split(line, chr(9)) AS h FROM outl_lines WHERE line_no = 0
),
outl_frames AS (
    SELECT b.path, CAST(b.line_no - 1 AS INTEGER) AS t,
        CASE WHEN b.c[list_position(h.h, 'framewise_displacement')] IS NULL OR b.c[list_position(h.h, 'framewise_displacement')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'framewise_displacement')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'framewise_displacement')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'framewise_displacement')] AS DOUBLE) END AS framewise_displacement,
        list_position(h.h, 'framewise_displacement') IS NOT NULL AS has_framewise_displacement
    FROM (SELECT path, line_no, string_split(line, chr(9)) AS c FROM outl_lines WHERE line_no > 0) b
    JOIN outl_header h USING (path)
),
outl_tables AS (
    SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS fname FROM outl_lines
),
outl_scan_table AS (
    SELECT CASE WHEN regexp_matches(fname, '(^|_)sub-') THEN regexp_extract(fname, '(?:^|_)sub-([^_.]*)', 1) END AS subject, CASE WHEN regexp_matches(fname, '(^|_)ses-') THEN regexp_extract(fname, '(?:^|_)ses-([^_.]*)', 1) END AS session,
           CASE WHEN regexp_full_match(CASE WHEN regexp_matches(fname, '(^|_)run-') THEN regexp_extract(fname, '(?:^|_)run-([^_.]*)', 1) END, '[0-9]+') THEN TRY_CAST(CASE WHEN regexp_matches(fname, '(^|_)run-') THEN regexp_extract(fname, '(?:^|_)run-([^_.]*)', 1) END AS INTEGER) END AS run,
           min(path) AS qc_path
    FROM outl_tables
    WHERE CASE WHEN regexp_matches(fname, '(^|_)task-') THEN regexp_extract(fname, '(?:^|_)task-([^_.]*)', 1) END = 'rest'
    GROUP BY ALL
    HAVING subject IS NOT NULL AND session IS NOT NULL AND run IS NOT NULL
),
pt_keys AS (
    SELECT DISTINCT path, regexp_extract(path, '[^/]*$') AS fname FROM pt
),
pt_scan AS (
    SELECT path, CASE WHEN regexp_matches(fname, '(^|_)sub-') THEN regexp_extract(fname, '(?:^|_)sub-([^_.]*)', 1) END AS subject, CASE WHEN regexp_matches(fname, '(^|_)ses-') THEN regexp_extract(fname, '(?:^|_)ses-([^_.]*)', 1) END AS session,
           CASE WHEN regexp_full_match(CASE WHEN regexp_matches(fname, '(^|_)run-') THEN regexp_extract(fname, '(?:^|_)run-([^_.]*)', 1) END, '[0-9]+') THEN TRY_CAST(CASE WHEN regexp_matches(fname, '(^|_)run-') THEN regexp_extract(fname, '(?:^|_)run-([^_.]*)', 1) END AS INTEGER) END AS run
    FROM pt_keys
),
censored AS (
    SELECT s.path, o.t FROM pt_scan s JOIN outl_scan_table t USING (subject, session, run)
    JOIN outl_frames o ON o.path = t.qc_path WHERE o.framewise_displacement = 1.0
),
marked AS (
    SELECT pt.path, pt.t, pt.parcel, CASE WHEN c.path IS NULL THEN pt.value END AS value
    FROM pt LEFT JOIN (SELECT DISTINCT path, t FROM censored) c ON c.path = pt.path AND c.t = pt.t
)
SELECT a.path, a.parcel AS parcel_a, b.parcel AS parcel_b,
       CASE WHEN count(a.value) >= 2 AND var_samp(a.value) > 0 AND var_samp(b.value) > 0 THEN corr(a.value, b.value) END AS r
FROM marked a JOIN marked b ON b.path = a.path AND b.t = a.t AND b.parcel > a.parcel
GROUP BY a.path, a.parcel, b.parcel
