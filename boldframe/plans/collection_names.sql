WITH atlases AS (SELECT DISTINCT atlas FROM atlas_labels)
SELECT atlas, 'preproc' AS source, 'full' AS stage, 'bold' AS product,
       'preproc-fmriprep_atlas-' || atlas || '_space-MNI152NLin6Asym_res-2_desc-full_bold' AS name FROM atlases
UNION ALL
SELECT atlas, 'preproc', 'filtered', 'bold',
       'preproc-fmriprep_atlas-' || atlas || '_space-MNI152NLin6Asym_res-2_fd-0.5_dvar-50.0_desc-filtered_bold' FROM atlases
UNION ALL
SELECT atlas, 'denoised', 'filtered', 'bold',
       'preproc-xcpd_atlas-' || atlas || '_space-MNI152NLin6Asym_res-2_fd-0.2_desc-filtered_bold' FROM atlases
UNION ALL
SELECT atlas, 'denoised', 'filtered', 'time',
       'preproc-xcpd_atlas-' || atlas || '_space-MNI152NLin6Asym_res-2_fd-0.2_desc-filtered_time' FROM atlases
