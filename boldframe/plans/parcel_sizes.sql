WITH a AS (SELECT DISTINCT atlas, voxel, label FROM atlas_voxels)
SELECT atlas, CAST(label AS INTEGER) AS parcel, CAST(count(*) AS BIGINT) AS n_voxels
FROM a WHERE label > 0 AND label = floor(label)
GROUP BY ALL
