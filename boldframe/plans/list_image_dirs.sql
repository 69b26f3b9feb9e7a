WITH dirs AS (
    SELECT regexp_extract(path, '^(/archive/study01/raw/[^/]+/[^/]+/[^/]+/I([0-9]+))/[^/]+$', 1) AS dir,
           regexp_extract(path, '^(/archive/study01/raw/[^/]+/[^/]+/[^/]+/I([0-9]+))/[^/]+$', 2) AS image_id,
           path
    FROM dataset_files
),
image_dirs AS (
    SELECT dir, image_id, CAST(count(DISTINCT path) AS BIGINT) AS n_files FROM dirs WHERE dir <> '' GROUP BY ALL
)
SELECT * FROM image_dirs
