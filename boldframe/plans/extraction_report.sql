WITH found AS (
    SELECT DISTINCT path,
        CASE WHEN contains(path, '.nii.gz') THEN split_part(split_part(path, '/', -1), '.nii.gz', 1) END AS stem
    FROM dataset_files
    WHERE regexp_matches(path, '^/archive/study01/derivatives/preproc/sub-[^/]*/ses-[^/]*/func/[^/]*_bold\.nii[^/]*$')
),
voxels AS (
    SELECT path, count(*) AS n_rows, count(DISTINCT (t, voxel)) FILTER (voxel BETWEEN 0 AND 209 AND t >= 0
        AND t < (SELECT any_value(dims[4]) FROM image_headers h WHERE h.path = v.path)) AS n_promised
    FROM voxel_values v GROUP BY path
),
checked AS (
    SELECT f.path, f.stem, CASE
        WHEN f.stem IS NULL THEN 'not_nifti'
        WHEN h.path IS NOT NULL AND NOT (len(h.dims) = 4 AND h.dims[1:3] = [6, 7, 5]) THEN 'off_grid'
        WHEN h.path IS NULL OR v.n_rows IS NULL THEN 'no_data'
        WHEN v.n_promised < 210 * h.dims[4] THEN 'truncated'
        ELSE 'written' END AS status
    FROM found f LEFT JOIN image_headers h ON h.path = f.path LEFT JOIN voxels v ON v.path = f.path
)
SELECT path, stem, CASE
    WHEN status = 'written' AND path < max(path) FILTER (status = 'written') OVER (PARTITION BY stem) THEN 'superseded'
    ELSE status END AS status
FROM checked
