WITH brain AS (SELECT DISTINCT voxel FROM atlas_voxels WHERE atlas = 'Coarse16' AND label > 0),
v AS (SELECT path, t, voxel, value FROM voxel_values WHERE path LIKE '%desc-preproc%'),
frames AS (SELECT DISTINCT path, t FROM v),
d AS (
    SELECT a.path, a.t, (a.value - b.value) * (a.value - b.value) AS sq
    FROM v a JOIN v b ON b.path = a.path AND b.voxel = a.voxel AND b.t = a.t - 1
    WHERE a.voxel IN (SELECT voxel FROM brain) AND isfinite(a.value) AND isfinite(b.value)
)
SELECT f.path, f.t, sqrt(avg(d.sq)) AS dvars FROM frames f LEFT JOIN d USING (path, t) GROUP BY f.path, f.t
