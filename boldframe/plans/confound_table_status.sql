WITH lines AS (
    SELECT path, line_no, regexp_replace(line, '\r+$', '') AS line FROM tsv_lines WHERE suffix(path, '_desc-confounds_timeseries.tsv')
),
h AS (SELECT path, string_split(line, chr(9)) AS h FROM lines WHERE line_no = 0),
n AS (SELECT path, count(*) AS n_frames FROM lines WHERE line_no > 0 GROUP BY path),
s AS (
    SELECT h.path, CAST(coalesce(n.n_frames, 0) AS BIGINT) AS n_frames,
           list_filter(['framewise_displacement', 'dvars', 'trans_x', 'trans_y', 'trans_z', 'rot_x', 'rot_y', 'rot_z', 'white_matter', 'csf', 'global_signal'], lambda c: list_position(h.h, c) IS NULL) AS missing_columns
    FROM h LEFT JOIN n USING (path)
)
SELECT path, n_frames, missing_columns,
       CASE WHEN len(missing_columns) > 0 THEN 'missing:' || array_to_string(missing_columns, ',')
            WHEN n_frames = 0 THEN 'header_only' ELSE 'ok' END AS status
FROM s
