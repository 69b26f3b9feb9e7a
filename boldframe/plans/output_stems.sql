SELECT DISTINCT path, split_part(regexp_extract(path, '[^/]*$'), '.nii.gz', 1) AS stem
FROM dataset_files WHERE strpos(regexp_extract(path, '[^/]*$'), '.nii.gz') > 0
