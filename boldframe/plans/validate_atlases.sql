WITH l AS (SELECT DISTINCT atlas, label FROM atlas_voxels),
a AS (
    SELECT atlas, CAST(count(*) AS BIGINT) AS n_labels,
           coalesce(bool_and(label = floor(label)) AND min(label) = 0 AND max(label) = count(*) - 1, false) AS valid
    FROM l GROUP BY atlas
)
SELECT atlas, n_labels, CASE WHEN valid THEN CAST(n_labels - 1 AS INTEGER) END AS n_parcels, valid FROM a
