WITH conf_lines AS (
    SELECT path, line_no, regexp_replace(line, '\r+$', '') AS line FROM tsv_lines WHERE suffix(path, '_desc-confounds_timeseries.tsv')
),
conf_header AS (
    SELECT path, string_split(line, chr(9)) AS h FROM conf_lines WHERE line_no = 0
),
conf_frames AS (
    SELECT b.path, CAST(b.line_no - 1 AS INTEGER) AS t,
        CASE WHEN b.c[list_position(h.h, 'framewise_displacement')] IS NULL OR b.c[list_position(h.h, 'framewise_displacement')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'framewise_displacement')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'framewise_displacement')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'framewise_displacement')] AS DOUBLE) END AS framewise_displacement,
        CASE WHEN b.c[list_position(h.h, 'dvars')] IS NULL OR b.c[list_position(h.h, 'dvars')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'dvars')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'dvars')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'dvars')] AS DOUBLE) END AS dvars,
        CASE WHEN b.c[list_position(h.h, 'trans_x')] IS NULL OR b.c[list_position(h.h, 'trans_x')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'trans_x')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'trans_x')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'trans_x')] AS DOUBLE) END AS trans_x,
        CASE WHEN b.c[list_position(h.h, 'trans_y')] IS NULL OR b.c[list_position(h.h, 'trans_y')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'trans_y')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'trans_y')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'trans_y')] AS DOUBLE) END AS trans_y,
        CASE WHEN b.c[list_position(h.h, 'trans_z')] IS NULL OR b.c[list_position(h.h, 'trans_z')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'trans_z')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'trans_z')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'trans_z')] AS DOUBLE) END AS trans_z,
        CASE WHEN b.c[list_position(h.h, 'rot_x')] IS NULL OR b.c[list_position(h.h, 'rot_x')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'rot_x')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'rot_x')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'rot_x')] AS DOUBLE) END AS rot_x,
        CASE WHEN b.c[list_position(h.h, 'rot_y')] IS NULL OR b.c[list_position(h.h, 'rot_y')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'rot_y')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'rot_y')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'rot_y')] AS DOUBLE) END AS rot_y,
        CASE WHEN b.c[list_position(h.h, 'rot_z')] IS NULL OR b.c[list_position(h.h, 'rot_z')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'rot_z')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'rot_z')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'rot_z')] AS DOUBLE) END AS rot_z,
        CASE WHEN b.c[list_position(h.h, 'white_matter')] IS NULL OR b.c[list_position(h.h, 'white_matter')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'white_matter')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'white_matter')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'white_matter')] AS DOUBLE) END AS white_matter,
        CASE WHEN b.c[list_position(h.h, 'csf')] IS NULL OR b.c[list_position(h.h, 'csf')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'csf')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'csf')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'csf')] AS DOUBLE) END AS csf,
        CASE WHEN b.c[list_position(h.h, 'global_signal')] IS NULL OR b.c[list_position(h.h, 'global_signal')] IN ('n/a', '') THEN NULL WHEN b.c[list_position(h.h, 'global_signal')] = 'inf' THEN 'inf'::DOUBLE WHEN b.c[list_position(h.h, 'global_signal')] = '-inf' THEN '-inf'::DOUBLE ELSE TRY_CAST(b.c[list_position(h.h, 'global_signal')] AS DOUBLE) END AS global_signal,
        list_position(h.h, 'framewise_displacement') IS NOT NULL AS has_framewise_displacement,
        list_position(h.h, 'dvars') IS NOT NULL AS has_dvars,
        list_position(h.h, 'trans_x') IS NOT NULL AS has_trans_x,
        list_position(h.h, 'trans_y') IS NOT NULL AS has_trans_y,
        list_position(h.h, 'trans_z') IS NOT NULL AS has_trans_z,
        list_position(h.h, 'rot_x') IS NOT NULL AS has_rot_x,
        list_position(h.h, 'rot_y') IS NOT NULL AS has_rot_y,
        list_position(h.h, 'rot_z') IS NOT NULL AS has_rot_z,
        list_position(h.h, 'white_matter') IS NOT NULL AS has_white_matter,
        list_position(h.h, 'csf') IS NOT NULL AS has_csf,
        list_position(h.h, 'global_signal') IS NOT NULL AS has_global_signal
    FROM (SELECT path, line_no, string_split(line, chr(9)) AS c FROM conf_lines WHERE line_no > 0) b
    JOIN conf_header h USING (path)
)
SELECT path, t, coalesce(framewise_displacement > 0.2 AND NOT (NOT isfinite(framewise_displacement) AND NOT isinf(framewise_displacement)), false) AS outlier FROM conf_frames
