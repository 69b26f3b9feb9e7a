SELECT DISTINCT voxel, CAST(voxel // 35 AS INTEGER) AS i, CAST((voxel % 35) // 5 AS INTEGER) AS j,
       CAST(voxel % 5 AS INTEGER) AS k FROM atlas_voxels
