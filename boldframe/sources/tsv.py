"""Tab-separated text tables (confounds, outliers, parcel means) stored as raw lines.

The lines table holds ``(path, line_no, line)``; line 0 is a table's header and line ``n > 0`` is
frame ``t = n - 1``. Columns are matched by header name, per file, so tables written with
different column orders never mix values. The header of each table becomes a small row of column
positions that is joined back to the table's lines on ``path``; Spark picks the join strategy from
the measured size of that side at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boldframe.functions.entities import file_name

DOUBLE_MAX = 1.7976931348623157e308

CONFOUNDS_SUFFIX = "_desc-confounds_timeseries.tsv"
OUTLIERS_SUFFIX = "_outliers.tsv"

# Confound columns the jobs read, in the order reports list them.
CONFOUND_COLUMNS = ("framewise_displacement", "dvars", "trans_x", "trans_y", "trans_z", "rot_x", "rot_y", "rot_z",
                    "white_matter", "csf", "global_signal")


def cells(line: str | Column = "line") -> Column:
    """A line's cells: trailing carriage returns dropped, split at tabs."""
    line = F.col(line) if isinstance(line, str) else line
    return F.split(F.regexp_replace(line, "\r+$", ""), "\t")


def number(cell: Column) -> Column:
    """A cell as a double: `n/a` or empty is NULL, `inf`/`-inf` are infinities."""
    return (F.when(cell.isNull() | cell.isin("n/a", ""), F.lit(None).cast("double"))
            .when(cell == "inf", F.lit(float("inf")))
            .when(cell == "-inf", F.lit(float("-inf")))
            .otherwise(cell.try_cast("double")))


def confound_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("path").endswith(CONFOUNDS_SUFFIX))


def outlier_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("path").endswith(OUTLIERS_SUFFIX))


def parcel_table_lines(lines: DataFrame) -> DataFrame:
    """Lines of parcel tables: `_timeseries.tsv` files whose name has a `seg-` piece."""
    marked = F.concat(F.lit("_"), file_name("path"))
    return lines.where(F.col("path").endswith("_timeseries.tsv") & (F.instr(marked, "_seg-") > 0))


def _headers(lines: DataFrame, columns) -> DataFrame:
    header = lines.where(F.col("line_no") == 0).select("path", cells().alias("_h"))
    return header.select("path", *[F.array_position("_h", c).cast("int").alias(f"_pos_{c}") for c in columns])


def named_frames(lines: DataFrame, columns=CONFOUND_COLUMNS, with_presence: bool = False) -> DataFrame:
    """One row per table and frame: ``path, t`` and each named column as a double.

    A column the table lacks is NULL. A header-only table gives no rows. With ``with_presence``,
    a boolean ``has_<name>`` per column tells whether the table's header holds it, which separates
    an absent column from a missing cell.
    """
    header = _headers(lines, columns)
    body = lines.where(F.col("line_no") > 0).select("path", (F.col("line_no") - 1).alias("t"), cells().alias("_c"))
    joined = body.join(header, "path")
    presence = [(F.col(f"_pos_{c}") > 0).alias(f"has_{c}") for c in columns] if with_presence else []
    return joined.select(
        "path", F.col("t").cast("int").alias("t"),
        *[number(F.get("_c", F.col(f"_pos_{c}") - 1)).alias(c) for c in columns], *presence)


def table_paths(lines: DataFrame) -> DataFrame:
    """Distinct table paths of a lines frame."""
    return lines.select("path").distinct()


def table_status(lines: DataFrame, required=CONFOUND_COLUMNS) -> DataFrame:
    """One row per table: frame count, which required columns it lacks, and a status text.

    status is `ok`, `header_only` (no frame lines), or `missing:<names>` listing absent columns.
    """
    header = _headers(lines, required)
    counts = (lines.where(F.col("line_no") > 0).groupBy("path").agg(F.count("*").alias("n_frames")))
    missing = F.array_compact(F.array(*[F.when(F.col(f"_pos_{c}") == 0, F.lit(c)) for c in required]))
    out = header.join(counts, "path", "left").select(
        "path", F.coalesce("n_frames", F.lit(0)).alias("n_frames"), missing.alias("missing_columns"))
    status = (F.when(F.size("missing_columns") > 0, F.concat(F.lit("missing:"), F.array_join("missing_columns", ",")))
              .when(F.col("n_frames") == 0, F.lit("header_only")).otherwise(F.lit("ok")))
    return out.withColumn("status", status)


def parcel_values(lines: DataFrame) -> DataFrame:
    """Positional parcel tables as ``path, t, parcel, value``: cell ``c`` is parcel ``c + 1``.

    `n/a` or empty gives 0 and infinities are clamped to the largest finite doubles.
    """
    body = lines.where(F.col("line_no") > 0).select("path", (F.col("line_no") - 1).cast("int").alias("t"),
                                                    cells().alias("_c"))
    exploded = body.select("path", "t", F.posexplode("_c").alias("_pos", "_cell"))
    v = number(F.col("_cell"))
    value = F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(F.least(F.greatest(v, F.lit(-DOUBLE_MAX)),
                                                                          F.lit(DOUBLE_MAX)))
    return exploded.select("path", "t", (F.col("_pos") + 1).cast("int").alias("parcel"), value.alias("value"))
