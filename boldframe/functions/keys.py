"""Column expressions for scan keys, output names and voxel positions.

Everything here is a plain column expression, so it is evaluated inside generated code next to the
scan that feeds it and never needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "MNI152NLin6Asym"
RESOLUTION = "2"

# A scan key splits into `key-value` pieces at `_`; each piece must hold exactly one `-`.
_KEY_PIECE = "[^_-]+-[^_-]*"
SCAN_KEY_PATTERN = f"^{_KEY_PIECE}(_{_KEY_PIECE})*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scan_key(subject: str | Column, session: str | Column, run_text: str | Column) -> Column:
    """`sub-<subject>_ses-<session>_run-<run>`; NULL when any part is missing.

    The run is used as written in the file name (`001`), so the key round-trips to the path text.
    """
    return F.concat(F.lit("sub-"), _col(subject), F.lit("_ses-"), _col(session), F.lit("_run-"), _col(run_text))


def parse_scan_key(key: str | Column) -> Column:
    """The key's pieces as a map, or NULL when a piece does not hold exactly one `-`."""
    key = _col(key)
    return F.when(key.rlike(SCAN_KEY_PATTERN), F.str_to_map(key, F.lit("_"), F.lit("-")))


def strip_non_alnum(c: str | Column) -> Column:
    """Text with every character other than ASCII letters and digits removed."""
    return F.regexp_replace(_col(c), "[^A-Za-z0-9]", "")


def trim_blanks(c: str | Column) -> Column:
    """Text without leading and trailing spaces and tabs (``trim`` alone keeps tabs)."""
    return F.regexp_replace(_col(c), r"^[ \t]+|[ \t]+$", "")


def strip_white(c: str | Column) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def output_stem(path: str | Column) -> Column:
    """The file name up to, not including, its first `.nii.gz`."""
    name = F.substring_index(_col(path), "/", -1)
    return F.substring_index(name, ".nii.gz", 1)


def voxel_position(voxel: str | Column, grid) -> tuple[Column, Column, Column]:
    """Row-major grid position ``(i, j, k)`` of a flat index, where voxel = (i*ny + j)*nz + k."""
    _, ny, nz = grid
    v = _col(voxel)
    return ((v / (ny * nz)).cast("int"), ((v % (ny * nz)) / nz).cast("int"), (v % nz).cast("int"))


def voxel_index(i: str | Column, j: str | Column, k: str | Column, grid) -> Column:
    """Flat row-major index of grid position ``(i, j, k)``."""
    _, ny, nz = grid
    return ((_col(i) * ny + _col(j)) * nz + _col(k)).cast("int")


def format_limit(value: float) -> str:
    """A limit as a decimal number with at least one fractional digit (`0.5`, `50.0`)."""
    text = repr(float(value))
    if "e" in text or "E" in text:
        text = f"{float(value):.12f}".rstrip("0")
        if text.endswith("."):
            text += "0"
    return text


def collection_name(source: str, atlas: str, stage: str, product: str, fd_max: float | None = None,
                    dvars_max: float | None = None) -> str:
    """Name of a saved collection.

    ``source`` is the producing tool's short name (`fmriprep` or `xcpd`), ``stage`` is `full` or
    `filtered`, ``product`` is `bold` or `time`. Limits that were applied appear as `fd-X` and
    `dvar-Y` pieces.
    """
    parts = [f"preproc-{source}", f"atlas-{atlas}", f"space-{SPACE}", f"res-{RESOLUTION}"]
    if fd_max is not None:
        parts.append(f"fd-{format_limit(fd_max)}")
    if dvars_max is not None:
        parts.append(f"dvar-{format_limit(dvars_max)}")
    parts.append(f"desc-{stage}")
    return "_".join(parts) + "_" + product


def series_target(subject: str | Column, viscode: str | Column, kind: str | Column, run: str | Column) -> Column:
    """Target file of a converted series in the standard folder tree.

    Structural: `sub-S/ses-V/anat/sub-S_ses-V_run-NNN_T1w.nii.gz`; functional:
    `sub-S/ses-V/func/sub-S_ses-V_task-rest_run-NNN_bold.nii.gz`, where S is the subject without
    non-alphanumerics and NNN the run zero-padded to three digits.
    """
    s = strip_non_alnum(subject)
    v = F.concat(F.lit("ses-"), _col(viscode))
    nnn = F.format_string("%03d", _col(run))
    stem = F.concat(F.lit("sub-"), s, F.lit("_"), v)
    anat = F.concat(F.lit("sub-"), s, F.lit("/"), v, F.lit("/anat/"), stem, F.lit("_run-"), nnn, F.lit("_T1w.nii.gz"))
    func = F.concat(F.lit("sub-"), s, F.lit("/"), v, F.lit("/func/"), stem, F.lit("_task-rest_run-"), nnn,
                    F.lit("_bold.nii.gz"))
    kind = _col(kind)
    return F.when(kind == "T1w", anat).when(kind == "bold", func)
