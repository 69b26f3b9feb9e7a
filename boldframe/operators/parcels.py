"""Atlas checks and the reduction of voxel time series to parcel means.

Voxel rows are ``(path, t, voxel, value)``; an atlas map is ``(atlas, voxel, parcel)`` with parcel 0
for background. The atlas is small and bounded by the voxel grid (one row per grid voxel at most),
so it is broadcast to the voxel scan; the only shuffle carries partial means per
``(path, t, atlas, parcel)``, which is smaller than the voxel table by the number of voxels per parcel.
The same aggregate also counts each frame's voxel rows, so checking that an image is complete
costs no second pass over the voxels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boldframe.session import materialize, shared_dir


# Largest atlas map (rows) that is broadcast to the voxel scan; larger maps use a shuffled join.
# The map's size is known before any data is read (atlases × grid voxels): ten full-resolution
# atlases of 902,629 voxels fit, at about 25 bytes a row.
BROADCAST_ATLAS_ROWS = 10_000_000
# Largest per-image key table (rows, one per image) that is broadcast; larger ones are shuffled.
BROADCAST_KEY_ROWS = 2_000_000


def not_nan(c: str | Column) -> Column:
    """NaN as NULL, so that aggregates skip it and comparisons treat it as missing."""
    c = F.col(c) if isinstance(c, str) else c
    return F.nanvl(c, F.lit(None).cast("double"))


def fill_missing(c: str | Column) -> Column:
    """NaN or NULL as 0; infinities are kept."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0))


def validate_atlases(atlas_voxels: DataFrame) -> DataFrame:
    """Per atlas: distinct label count, and whether the labels are exactly the integers 0..P."""
    labels = atlas_voxels.select("atlas", "label").distinct()
    agg = labels.groupBy("atlas").agg(
        F.count("*").alias("n_labels"),
        F.min("label").alias("_min"),
        F.max("label").alias("_max"),
        F.bool_and(F.col("label") == F.floor("label")).alias("_whole"),
    )
    valid = F.coalesce(F.col("_whole") & (F.col("_min") == 0) & (F.col("_max") == F.col("n_labels") - 1),
                       F.lit(False))
    return agg.select(
        "atlas", F.col("n_labels").cast("bigint").alias("n_labels"),
        F.when(valid, (F.col("n_labels") - 1).cast("int")).alias("n_parcels"),
        valid.alias("valid"))


def require_valid_atlases(atlas_voxels: DataFrame, atlases) -> dict[str, int]:
    """Parcel counts of the named atlases; raises ValueError if one is absent or invalid."""
    wanted = list(atlases)
    rows = validate_atlases(atlas_voxels.where(F.col("atlas").isin(wanted))).collect()
    found = {r["atlas"]: r for r in rows}
    for name in wanted:
        if name not in found:
            raise ValueError(f"atlas {name!r} has no voxels")
        if not found[name]["valid"]:
            raise ValueError(f"atlas {name!r} labels are not exactly the integers 0..P")
    return {name: found[name]["n_parcels"] for name in wanted}


def atlas_map(atlas_voxels: DataFrame, atlases, n_voxels: int) -> DataFrame:
    """``(atlas, voxel, parcel, primary)`` for the named atlases, voxels inside the grid only.

    At most one row per atlas and grid voxel, which bounds the map by ``len(atlases) * n_voxels``.
    ``primary`` marks one atlas row per voxel, so that counts of voxel rows taken after joining
    several atlases count each voxel row once.
    """
    in_grid = (F.col("voxel") >= 0) & (F.col("voxel") < n_voxels)
    chosen = (atlas_voxels.where(F.col("atlas").isin(list(atlases)) & in_grid)
              .select("atlas", "voxel", F.col("label").cast("int").alias("parcel"))
              .dropDuplicates(["atlas", "voxel"]))
    first = chosen.groupBy("voxel").agg(F.min("atlas").alias("_first"))
    return chosen.join(first, "voxel").select(
        "atlas", "voxel", "parcel", (F.col("atlas") == F.col("_first")).alias("primary"))


def _maybe_broadcast(df: DataFrame, n_rows: int | None) -> DataFrame:
    return F.broadcast(df) if n_rows is not None and n_rows <= BROADCAST_ATLAS_ROWS else df


def parcel_partials(voxels: DataFrame, amap: DataFrame, n_voxels: int, amap_rows: int | None = None,
                    key: str = "path") -> DataFrame:
    """One aggregate pass over voxel rows.

    Returns ``(<key>, t, atlas, parcel, mean, n_in, n_rows)``: ``mean`` skips NaN (NULL when no value
    remains); ``n_in`` counts the frame's voxel rows inside the grid and ``n_rows`` all its rows,
    each voxel row once. Voxels outside every atlas land in a group with NULL atlas.
    """
    joined = voxels.select(key, "t", "voxel", "value").join(_maybe_broadcast(amap, amap_rows), "voxel", "left")
    counted = F.col("primary") | F.col("atlas").isNull()
    in_grid = (F.col("voxel") >= 0) & (F.col("voxel") < n_voxels)
    return joined.groupBy(key, "t", "atlas", "parcel").agg(
        F.avg(not_nan("value")).alias("mean"),
        F.count_if(counted & in_grid).alias("n_in"),
        F.count_if(counted).alias("n_rows"),
    )


def frame_counts(partials: DataFrame, key: str = "path") -> DataFrame:
    """Per image and frame: voxel rows inside the grid (``n_in``) and all voxel rows (``n_rows``)."""
    return partials.groupBy(key, "t").agg(F.sum("n_in").alias("n_in"), F.sum("n_rows").alias("n_rows"))


def voxel_frame_counts(voxels: DataFrame, n_voxels: int, key: str = "path") -> DataFrame:
    """Per image and frame, straight from voxel rows: rows inside the grid and all rows."""
    in_grid = (F.col("voxel") >= 0) & (F.col("voxel") < n_voxels)
    return voxels.groupBy(key, "t").agg(F.count_if(in_grid).alias("n_in"), F.count("*").alias("n_rows"))


def image_integrity(headers: DataFrame, partials: DataFrame | None, grid, counts: DataFrame | None = None,
                    key: str = "path") -> DataFrame:
    """Per header with four dims: expected and found rows and a status.

    status: `off_grid` (first three dims differ from ``grid``), `no_data` (no voxel rows),
    `truncated` (some promised ``(t, voxel)`` missing) or `ok`. Frame counts come from the
    parcel partials of the same pass, or from ``counts`` (:func:`voxel_frame_counts`). Images are
    identified by ``key``, a column of both inputs; ``path`` is kept when the headers hold it.
    """
    nx, ny, nz = grid
    n_vox = nx * ny * nz
    carried = [key] + (["path"] if key != "path" and "path" in headers.columns else [])
    scans = headers.where(F.size("dims") == 4).select(
        *carried, F.col("dims"),
        F.get("dims", 3).alias("_frames"),
        ((F.get("dims", 0) == nx) & (F.get("dims", 1) == ny) & (F.get("dims", 2) == nz)).alias("_on_grid"))
    per_frame = (counts if counts is not None else frame_counts(partials, key)).join(
        scans.select(key, "_frames"), key)
    per_path = per_frame.groupBy(key).agg(
        F.sum("n_rows").alias("found_rows"),
        F.count_if((F.col("t") >= 0) & (F.col("t") < F.col("_frames")) & (F.col("n_in") == n_vox)).alias("_full"))
    expected = F.aggregate("dims", F.lit(1).cast("bigint"), lambda acc, d: acc * d)
    out = scans.join(per_path, key, "left").select(
        *carried, expected.alias("expected_rows"),
        F.coalesce("found_rows", F.lit(0)).cast("bigint").alias("found_rows"),
        "_on_grid", "_frames", F.coalesce("_full", F.lit(0)).alias("_full"))
    status = (F.when(~F.col("_on_grid"), F.lit("off_grid"))
              .when(F.col("found_rows") == 0, F.lit("no_data"))
              .when(F.col("_full") < F.col("_frames"), F.lit("truncated"))
              .otherwise(F.lit("ok")))
    return out.select(*carried, "expected_rows", "found_rows", status.alias("status"))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_KEY_ROWS) -> DataFrame:
    """``df`` marked for broadcast when a count shows it has at most ``max_rows`` rows.

    For side tables whose size grows with the number of images rather than with their content
    (one row per image); beyond the limit the join falls back to a shuffle.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def parcel_means(partials: DataFrame, usable: DataFrame | None = None, key: str = "path") -> DataFrame:
    """``(<key>, t, atlas, parcel, value)`` for parcels > 0; NaN-only parcels give 0, infinities stay.

    With ``usable`` (a frame holding ``key``), only those images are kept; its other columns (such
    as the path of an image id) are carried into the result.
    """
    means = partials.where(F.col("atlas").isNotNull() & (F.col("parcel") > 0))
    carried = [key]
    if usable is not None:
        means = means.join(broadcast_if_small(usable), key)
        carried = usable.columns
    return means.select(*carried, F.col("t").cast("int").alias("t"), "atlas",
                        F.col("parcel").cast("int").alias("parcel"), fill_missing("mean").alias("value"))


def image_keys(headers: DataFrame) -> DataFrame:
    """``(path, image_id)``: a compact integer id for every image path, stored in the shared folder.

    Voxel rows carry their long path string through every hash and shuffle; swapping it for an id
    before the voxel work shrinks the shuffled bytes, and the stored table lets the join carry no
    predicates from the plan that chose the images.
    """
    ids = headers.select("path").distinct().withColumn("image_id", F.monotonically_increasing_id())
    return materialize(ids, "image-keys")


def parcellate(voxels: DataFrame, headers: DataFrame, atlas_voxels: DataFrame, atlases, grid,
               with_status: bool = False):
    """Parcel mean time series of every usable image for each named atlas.

    Atlases are validated first (a ValueError names an invalid one). Usable images have a header
    on ``grid`` and every promised ``(t, voxel)`` row; voxel rows of paths without a header are
    ignored. Returns ``(image_id, path, t, atlas, parcel, value)``, and with ``with_status`` also the
    per-image integrity table. ``image_id`` stands for the path within both, as a short key to group many rows by.
    """
    atlases = [atlases] if isinstance(atlases, str) else list(atlases)
    require_valid_atlases(atlas_voxels, atlases)
    nx, ny, nz = grid
    amap = atlas_map(atlas_voxels, atlases, nx * ny * nz)
    keys = image_keys(headers)
    by_id = voxels.join(broadcast_if_small(keys), "path").select("image_id", "t", "voxel", "value")
    partials = parcel_partials(by_id, amap, nx * ny * nz, amap_rows=len(atlases) * nx * ny * nz, key="image_id")
    # One pass over the voxels feeds both the integrity check and the means: the partials, far
    # smaller than the voxel rows, are checkpointed to the shared folder and read twice.
    shared_dir(partials.sparkSession)
    partials = partials.checkpoint(eager=True)
    # One row per image, stored because the count, the join and the callers' status rows all read it.
    integrity = materialize(image_integrity(headers.join(keys, "path"), partials, grid, key="image_id"), "image-integrity")
    usable = integrity.where(F.col("status") == "ok").select("image_id", "path")
    means = parcel_means(partials, usable, key="image_id")
    return (means, integrity) if with_status else means


def voxel_coordinates(voxel: str | Column, grid) -> tuple[Column, Column, Column]:
    """Row-major grid position ``(i, j, k)`` of a flat voxel index: voxel = (i*ny + j)*nz + k."""
    _, ny, nz = grid
    v = F.col(voxel) if isinstance(voxel, str) else voxel
    return (F.floor(v / (ny * nz)).cast("int"), F.floor((v % (ny * nz)) / nz).cast("int"), (v % nz).cast("int"))


def scan_matrices(means: DataFrame, keys=("path",)) -> DataFrame:
    """Each image's frames × parcels matrix: rows in time order, parcels in label order.

    The matrix of one image is bounded by its frame count times the atlas's parcel count.
    """
    keys = list(keys)
    rows = means.groupBy(*keys, "t").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("parcel", "value"))), lambda s: s["value"]).alias("row"))
    mats = rows.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("t", "row"))), lambda s: s["row"]).alias("matrix"))
    return mats.select(*keys, F.size("matrix").cast("int").alias("n_frames"), "matrix")


def keyed_voxels(voxels: DataFrame, headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Voxel rows of the headers' images keyed by image id, and the ``(path, image_id)`` table."""
    keys = image_keys(headers)
    by_id = voxels.join(broadcast_if_small(keys), "path").select("image_id", "t", "voxel", "value")
    return by_id, keys


def usable_ids(by_id: DataFrame, headers: DataFrame, keys: DataFrame, grid) -> DataFrame:
    """``(image_id, path)`` of images on ``grid`` whose voxel rows hold every promised ``(t, voxel)``.

    One row per image, stored so that the voxels are counted once, and marked for broadcast when a count shows it is small.
    """
    nx, ny, nz = grid
    counts = voxel_frame_counts(by_id, nx * ny * nz, key="image_id")
    integrity = image_integrity(headers.join(keys, "path"), None, grid, counts=counts, key="image_id")
    return broadcast_if_small(materialize(integrity.where(F.col("status") == "ok").select("image_id", "path"), "usable-images"))


def parcellate_with_coverage(voxels: DataFrame, headers: DataFrame, atlas_voxels: DataFrame, atlases, grid,
                             min_coverage: float = 0.0) -> DataFrame:
    """Masked parcel means with each parcel's coverage, for several atlases in one pass.

    A voxel is in an image's mask when its value is finite in every frame. The parcels' voxels outside it are
    listed first and, unless they are very many, broadcast, so that voxel rows are not shuffled. ``coverage`` is the share of a parcel's
    voxels in the mask; ``value`` is the mean over mask voxels, NULL when coverage is 0 or below
    ``min_coverage``. The same aggregate counts each frame's voxel rows, so the integrity check
    needs no second pass; only usable images are kept. Returns ``(path, atlas, t, parcel,
    coverage, value)``.
    """
    atlases = [atlases] if isinstance(atlases, str) else list(atlases)
    require_valid_atlases(atlas_voxels, atlases)
    nx, ny, nz = grid
    n_vox = nx * ny * nz
    amap = atlas_map(atlas_voxels, atlases, n_vox)
    by_id, keys = keyed_voxels(voxels, headers)
    value = F.col("value")
    is_finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    in_parcels = _maybe_broadcast(amap.where("parcel > 0").select("voxel").distinct(), n_vox)
    outside = materialize(by_id.where(~is_finite).join(in_parcels, "voxel", "left_semi").select("image_id", "voxel").distinct(),
                          "voxels-outside-mask")
    masked = by_id.join(broadcast_if_small(outside.withColumn("_out", F.lit(True))), ["image_id", "voxel"], "left").withColumn(
        "_in", F.col("_out").isNull())
    joined = masked.join(_maybe_broadcast(amap, len(atlases) * n_vox), "voxel", "left")
    counted = F.col("primary") | F.col("atlas").isNull()
    in_grid = (F.col("voxel") >= 0) & (F.col("voxel") < n_vox)
    agg = joined.groupBy("image_id", "atlas", "t", "parcel").agg(
        F.count_if("_in").alias("_n_mask"), F.count("*").alias("_n"),
        F.avg(F.when(F.col("_in"), value)).alias("_mean"),
        F.count_if(counted & in_grid).alias("n_in"), F.count_if(counted).alias("n_rows"))
    shared_dir(agg.sparkSession)
    agg = agg.checkpoint(eager=True)
    integrity = image_integrity(headers.join(keys, "path"), agg, grid, key="image_id")
    usable = broadcast_if_small(integrity.where(F.col("status") == "ok").select("image_id", "path"))
    parcels = agg.where(F.col("atlas").isNotNull() & (F.col("parcel") > 0))
    coverage = F.col("_n_mask") / F.col("_n")
    keep = (coverage > 0) & (coverage >= F.lit(float(min_coverage)))
    return parcels.join(usable, "image_id").select(
        "path", "atlas", F.col("t").cast("int").alias("t"), F.col("parcel").cast("int").alias("parcel"),
        coverage.alias("coverage"), F.when(keep, F.col("_mean")).alias("value"))
