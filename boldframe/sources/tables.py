"""Access to the study's tables, stored as one Parquet dataset per table under a root folder.

Every reader selects only the columns its caller needs, so the Parquet scan prunes the rest and
filters written against these frames reach the scan as pushed predicates.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STUDY_ROOT = "/archive/study01"

# Tables a study keeps, with the columns each one holds.
STUDY_TABLES = {
    "dataset_files": ("path", "size_bytes", "modified_at"),
    "image_headers": ("path", "dims", "voxel_mm", "tr_seconds", "datatype"),
    "voxel_values": ("path", "t", "voxel", "value"),
    "tsv_lines": ("path", "line_no", "line"),
    "sidecar_docs": ("path", "body"),
    "visit_manifest": ("subject_id", "viscode", "fmri_images", "mri_images"),
    "series_info": ("subject_id", "viscode", "seq", "series_id", "series_description", "total_files",
                    "dcm_dir_name", "dim1", "dim2", "dim3", "dim4", "repetition_time", "echo_time",
                    "protocol_name", "image_type", "is_derived", "is_motion_corrected", "acquired_at"),
    "job_outcomes": ("job_id", "stage", "config", "exit_code", "error", "finished_at"),
    "atlas_voxels": ("atlas", "voxel", "label"),
    "atlas_labels": ("atlas", "parcel_index", "label"),
    "subject_requests": ("line_no", "line"),
    "image_files": ("path", "content"),
    "surface_files": ("path", "size_bytes", "modified_at"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


@dataclass
class Study:
    """A study's tables under ``root`` plus the layout facts the jobs need.

    ``study_root`` is the folder of the study in the file listing, which may list other studies too; it
    holds ``raw``, ``derivatives`` and ``atlases``. ``atlas_grid`` is the voxel grid of the atlases,
    ``(nx, ny, nz)``; when it is not given, it is the shape that the headers of all atlas label images
    agree on, read the first time a job needs it.
    """

    spark: SparkSession
    root: str
    study_root: str = STUDY_ROOT
    atlas_grid: tuple[int, int, int] | None = None

    def table(self, name: str, *columns: str) -> DataFrame:
        """A fresh read of one table (narrowed to ``columns``), so that two branches of one job that
        read the same table can be joined without their columns being taken for one another."""
        df = self.spark.read.parquet(table_path(self.root, name))
        return df.select(*columns) if columns else df

    @property
    def grid(self) -> tuple[int, int, int]:
        if self.atlas_grid is None:
            self.atlas_grid = self._grid_of_labels(r"/atlases/atlas-[^/]+/[^/]*_dseg\.nii(\.gz)?$")
        return self.atlas_grid

    def grid_of(self, atlas: str) -> tuple[int, int, int]:
        """The grid of one atlas, whatever grids others have."""
        return self.atlas_grid or self._grid_of_labels(rf"/atlases/atlas-{re.escape(atlas)}/[^/]*_dseg\.nii(\.gz)?$")

    def _grid_of_labels(self, paths: str) -> tuple[int, int, int]:
        labels = self.table("image_headers", "path", "dims").where(F.col("path").rlike(paths))
        found = labels.select("dims").distinct().take(2)
        if len(found) != 1:
            raise ValueError("atlas label images have no header or different grids; give atlas_grid")
        return tuple(int(d) for d in found[0]["dims"])

    @property
    def n_voxels(self) -> int:
        nx, ny, nz = self.grid
        return nx * ny * nz

    @property
    def raw_root(self) -> str:
        return f"{self.study_root}/raw"

    @property
    def preproc_root(self) -> str:
        return f"{self.study_root}/derivatives/preproc/"

    @property
    def denoise_root(self) -> str:
        return f"{self.study_root}/derivatives/denoise/"
