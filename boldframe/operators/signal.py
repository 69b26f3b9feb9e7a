"""Time-series cleaning: motion measures, the nuisance design, regression, filtering and connectivity.

Steps that look one frame back in a text table (displacement, the design's differences) join each
frame to the frame before it, which spreads the work by table and frame. Steps over voxel series
(DVARS, interpolation) are ``lag``/``last`` windows partitioned by image and voxel, so a partition
holds one voxel's series and its size is bounded by the frame count. Steps that need the whole matrix of one scan
(least squares, the Fourier filter, correlation, the 3-D blur of one frame) run as grouped pandas
functions with NumPy on Arrow batches; each group is one scan or one frame, bounded by frames times
parcels or by the voxel grid, never by the size of the study.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MOTION_COLUMNS = ("trans_x", "trans_y", "trans_z", "rot_x", "rot_y", "rot_z")
TISSUE_COLUMNS = ("white_matter", "csf", "global_signal")
# The nine base signals of the 36-parameter model, in design order.
BASE_SIGNALS = MOTION_COLUMNS + TISSUE_COLUMNS

FWHM_TO_SIGMA = 1.0 / (2.0 * math.sqrt(2.0 * math.log(2.0)))


def finite(c: str | Column) -> Column:
    """True for a value that is neither NULL, NaN nor infinite."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def with_previous_frame(frames: DataFrame, columns, key: str = "path") -> DataFrame:
    """``frames`` with ``prev_<c>`` holding column ``c`` of frame ``t - 1`` of the same table.

    A join on ``(key, t)`` against the frames shifted by one, rather than a ``lag`` window: the
    join spreads rows by table and frame, so a table holding a large share of all frames does not
    end up in one task. ``has_prev`` tells whether frame ``t - 1`` exists.
    """
    shifted = frames.select(key, (F.col("t") + 1).alias("t"), F.lit(True).alias("has_prev"),
                            *[F.col(c).alias(f"prev_{c}") for c in columns])
    joined = frames.join(shifted, [key, "t"], "left")
    return joined.withColumn("has_prev", F.coalesce(F.col("has_prev"), F.lit(False)))


def framewise_displacement(frames: DataFrame, radius: float | Column = 50.0) -> DataFrame:
    """``(path, t, fd, fd_recorded)``: summed absolute frame-to-frame change of the six motion values.

    Rotations (radians) count as arc length on a sphere of ``radius`` mm, one number or a column of ``frames``. ``fd`` is NULL at the first
    frame, after a missing frame, and when any of the twelve values is missing.
    """
    paired = with_previous_frame(frames, MOTION_COLUMNS)

    def change(c: str) -> Column:
        return F.abs(F.col(c) - F.col(f"prev_{c}"))

    trans = change("trans_x") + change("trans_y") + change("trans_z")
    rot = change("rot_x") + change("rot_y") + change("rot_z")
    return paired.select("path", "t", F.when(F.col("has_prev"), trans + (radius if isinstance(radius, Column) else F.lit(float(radius))) * rot).alias("fd"),
                         F.col("framewise_displacement").alias("fd_recorded"))


def dvars(voxels: DataFrame, brain: DataFrame, key: str = "path") -> DataFrame:
    """``(<key>, t, dvars)``: RMS over brain voxels of the change from frame t-1 to frame t.

    ``brain`` holds the voxel indexes to use (a bounded atlas mask, broadcast). Only voxels whose two
    values are finite count; the result is NULL at the first frame, after a missing frame, or when
    no voxel qualifies. Every frame present in the voxel rows gets a row. The lag window, partitioned by
    image and voxel, shuffles brain voxels only.
    """
    mask = F.broadcast(brain.select("voxel").distinct())
    w = Window.partitionBy(key, "voxel").orderBy("t")
    inside = voxels.select(key, "t", "voxel", "value").join(mask, "voxel")
    prev_v = F.lag("value").over(w)
    prev_t = F.lag("t").over(w)
    diff = F.when((prev_t == F.col("t") - 1) & finite("value") & finite(prev_v), F.col("value") - prev_v)
    changes = inside.select(key, "t", diff.alias("_d")).groupBy(key, "t").agg(
        F.sqrt(F.avg(F.col("_d") * F.col("_d"))).alias("dvars"))
    return voxels.select(key, "t").distinct().join(changes, [key, "t"], "left")


def confound_design(frames: DataFrame, signals=BASE_SIGNALS) -> DataFrame:
    """``(path, t, design)``: the signals, their differences, and the squares of both (4 × 9 = 36).

    Differences are 0 at the first frame and NULL after a missing frame. An entry is NULL where its
    inputs are missing, including a column the table lacks (``has_<name>`` false).
    """
    paired = with_previous_frame(frames, signals)
    xs, ds = [], []
    for s in signals:
        x = F.when(F.col(f"has_{s}"), F.col(s))
        xs.append(x)
        ds.append(F.when(~F.col(f"has_{s}"), F.lit(None).cast("double"))
                  .when(F.col("t") == 0, F.lit(0.0))
                  .when(F.col("has_prev"), F.col(s) - F.col(f"prev_{s}")))
    entries = xs + ds + [x * x for x in xs] + [d * d for d in ds]
    return paired.select("path", "t", F.array(*entries).alias("design"))


def _empty(columns: dict[str, str]) -> pd.DataFrame:
    return pd.DataFrame({name: pd.Series(dtype=dtype) for name, dtype in columns.items()})


def _wide(series: pd.DataFrame, column: str = "parcel") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A long ``(t, <column>, value)`` frame as frames × columns: (frame ids, column ids, matrix).

    Frames come out in time order and columns in ascending order; absent cells are NaN.
    """
    t_ids, t_pos = np.unique(series["t"].to_numpy(), return_inverse=True)
    c_ids, c_pos = np.unique(series[column].to_numpy(), return_inverse=True)
    matrix = np.full((len(t_ids), len(c_ids)), np.nan)
    matrix[t_pos, c_pos] = series["value"].to_numpy(dtype=float)
    return t_ids, c_ids, matrix


def _long(path, t_ids: np.ndarray, c_ids: np.ndarray, matrix: np.ndarray, value_name: str,
          column: str = "parcel", key: str = "path") -> pd.DataFrame:
    """The inverse of :func:`_wide`, with the group's image key (``key`` column) in front."""
    return pd.DataFrame({
        key: path,
        "t": np.repeat(t_ids, len(c_ids)).astype("int32"),
        column: np.tile(c_ids, len(t_ids)).astype("int32"),
        value_name: matrix.reshape(-1),
    })


def _design_matrix(rows: pd.DataFrame, t_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Design rows aligned to ``t_ids``: (matrix with NaN where missing, fd per frame)."""
    rows = rows.drop_duplicates("t").set_index("t").reindex(t_ids)
    design = [np.asarray(d, dtype=float) if isinstance(d, (list, tuple, np.ndarray)) else None
              for d in rows["design"]]
    width = max((len(d) for d in design if d is not None), default=0)
    x = np.full((len(t_ids), width), np.nan)
    for i, d in enumerate(design):
        if d is not None and len(d) == width:
            x[i] = d
    return x, rows["fd"].to_numpy(dtype=float)


RESIDUAL_SCHEMA = "path string, t int, parcel int, residual double"


def least_coefficients(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Least-squares coefficients of each column of ``y``; where columns of ``x`` depend on each other, the smallest ones.

    Columns are scaled to length 1 to tell dependent ones from small ones. What may be added to the coefficients without
    changing the fit is then chosen so that they are smallest in the units of ``x``.
    """
    norms = np.linalg.norm(x, axis=0)
    norms[norms == 0] = 1.0
    left, sizes, right = np.linalg.svd(x / norms, full_matrices=len(x) < x.shape[1])
    rank = int((sizes > sizes.max(initial=0) * max(x.shape) * np.finfo(float).eps).sum())
    found = right[:rank].T @ ((left[:, :rank].T @ y) / sizes[:rank, None]) / norms[:, None]
    free = right[rank:].T / norms[:, None]
    if free.size:
        free, _ = np.linalg.qr(free / np.linalg.norm(free, axis=0))
        found -= free @ (free.T @ found)
    return found


def fitted_residuals(x: np.ndarray, y: np.ndarray, fit_rows: np.ndarray) -> np.ndarray:
    """What least squares on the rows ``fit_rows`` leaves of each column of ``y``.

    A column of ``y`` with a non-finite value among the fitted rows has no fit and gives NaN; the others keep theirs.
    """
    finite = np.isfinite(y[fit_rows]).all(axis=0)
    residuals = np.full(y.shape, np.nan)
    residuals[:, finite] = y[:, finite] - x @ least_coefficients(x[fit_rows], y[fit_rows][:, finite])
    return residuals


def regress_confounds(series: DataFrame, design: DataFrame, fd_max: float = 0.2) -> DataFrame:
    """Residuals of each scan's parcel series after least squares on an intercept and the design.

    ``series`` is ``(path, t, parcel, value)``; ``design`` is ``(path, t, design, fd)`` keyed by the
    same image path. The fit uses frames with a complete design and ``fd`` at most ``fd_max`` or
    missing; rank-deficient designs get the minimum-norm solution. Every frame with a complete
    design gets a residual, others a NULL. Scans without design rows or fit frames are left out.
    The two inputs meet in a cogroup keyed by path, so each task sees one scan at a time.
    """
    out_cols = {"path": object, "t": "int32", "parcel": "int32", "residual": "float64"}

    def fit(key, values, rows):
        if values.empty or rows.empty:
            return _empty(out_cols)
        t_ids, parcels, yv = _wide(values)
        x, fd = _design_matrix(rows, t_ids)
        complete = np.isfinite(x).all(axis=1) & (x.shape[1] > 0)
        fit_rows = complete & (np.isnan(fd) | (fd <= fd_max))
        if not fit_rows.any():
            return _empty(out_cols)
        xi = np.column_stack([np.ones(len(t_ids)), np.where(np.isfinite(x), x, 0.0)])
        resid = fitted_residuals(xi, yv, fit_rows)
        resid[~complete] = np.nan
        return _long(key[0], t_ids, parcels, resid, "residual")

    left = series.select("path", "t", "parcel", "value").groupBy("path")
    right = design.select("path", "t", "design", "fd").groupBy("path")
    return left.cogroup(right).applyInPandas(fit, RESIDUAL_SCHEMA)


def fourier_band_mask(n: int, tr: float, low: float, high: float) -> np.ndarray:
    """Which DFT coefficients of an ``n``-frame series lie in ``[low, high]`` Hz."""
    k = np.arange(n)
    freq = np.minimum(k, n - k) / (n * tr)
    return (freq >= low) & (freq <= high)


def butterworth_band(tr: float, low: float, high: float, order: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Numerator and denominator of a digital Butterworth band-pass for one sample every ``tr`` seconds."""
    # A band that reaches beyond half the sampling rate ends there.
    ends = 2 / tr * np.tan(np.pi * np.minimum([low * tr, high * tr], [0.49, 0.499]))
    width, centre = ends[1] - ends[0], ends[0] * ends[1]
    # The low-pass filter's poles on the unit circle, moved to the band, then to the digital plane.
    poles = np.exp(1j * np.pi * (2 * np.arange(order) + order + 1) / (2 * order)) * width / 2
    root = np.sqrt(poles ** 2 - centre)
    poles = np.concatenate([poles + root, poles - root]) * tr / 2
    numerator = np.poly([1.0] * order + [-1.0] * order)
    denominator = np.real(np.poly((1 + poles) / (1 - poles)))
    turn = np.exp(-2j * np.arctan(np.sqrt(centre) * tr / 2) * np.arange(2 * order + 1))
    return numerator / np.abs(numerator @ turn / (denominator @ turn)), denominator


def filtered_once(numerator: np.ndarray, denominator: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The recursive filter along the rows of ``y``, started as if the first row had lasted forever."""
    size = len(denominator) - 1
    step = np.eye(size, k=1)
    step[:, 0] -= denominator[1:]
    state = np.linalg.solve(np.eye(size) - step, numerator[1:] - denominator[1:] * numerator[0])[:, None] * y[0]
    out = np.empty_like(y)
    for t, row in enumerate(y):
        out[t] = numerator[0] * row + state[0]
        state = np.vstack([state[1:], np.zeros_like(row)]) + numerator[1:, None] * row - denominator[1:, None] * out[t]
    return out


def butterworth_filter(y: np.ndarray, tr: float, low: float, high: float) -> np.ndarray:
    """Rows of ``y`` filtered forwards and backwards, so that nothing shifts in time.

    Both ends are continued by their mirror image through the end point, as far as the series is long but at most one
    period of ``low``.
    """
    numerator, denominator = butterworth_band(tr, low, high)
    more = min(len(y) - 1, math.ceil(1 / (low * tr)))
    extended = np.concatenate([2 * y[0] - y[more:0:-1], y, 2 * y[-1] - y[-2:-more - 2:-1]]) if more else y
    for _ in range(2):
        extended = filtered_once(numerator, denominator, extended)[::-1]
    return extended[more:more + len(y)]


def fourier_filter(y: np.ndarray, tr: float, low: float, high: float) -> np.ndarray:
    """Rows of ``y`` without any Fourier component outside the band."""
    mask = fourier_band_mask(len(y), tr, low, high)
    return np.real(np.fft.ifft(np.fft.fft(y, axis=0) * mask[:, None], axis=0))


BAND_FILTERS = {"fourier": fourier_filter, "butterworth": butterworth_filter}
BAND_SCHEMA = "path string, t int, parcel int, value double"


def bandpass(series: DataFrame, tr: DataFrame, low: float = 0.009, high: float = 0.08, method: str = "fourier") -> DataFrame:
    """Each ``(path, parcel)`` series with frequencies outside ``[low, high]`` Hz removed.

    ``method`` is `fourier` (a sharp cut) or `butterworth` (second order, without a shift in time). ``tr`` is
    ``(path, tr_seconds)``. The series of one image are filtered together as one frames × parcels matrix; frames are
    taken in time order and their spacing is the repetition time.
    """
    band_filter = BAND_FILTERS[method]
    out_cols = {"path": object, "t": "int32", "parcel": "int32", "value": "float64"}

    def filt(key, pdf):
        rep = pdf["tr_seconds"].iloc[0]
        t_ids, parcels, y = _wide(pdf)
        if rep is None or not np.isfinite(rep) or rep <= 0 or len(t_ids) == 0:
            return _empty(out_cols)
        return _long(key[0], t_ids, parcels, band_filter(y, float(rep), low, high), "value")

    joined = series.select("path", "t", "parcel", "value").join(tr.select("path", "tr_seconds"), "path")
    return joined.groupBy("path").applyInPandas(filt, BAND_SCHEMA)


def interpolate_censored(series: DataFrame, keys, censored: str = "censored", value: str = "value") -> DataFrame:
    """Replace censored values by linear interpolation between the nearest kept frames.

    Before the first or after the last kept frame the nearest kept value is carried; a series
    without any kept frame stays NULL there. Adds ``interpolated`` (true where a value was filled).
    """
    keys = list(keys)
    kept = F.when(~F.col(censored), F.struct(F.col("t").alias("t"), F.col(value).alias("v")))
    # Both neighbours come from running frames (start of the partition up to the row before), one in
    # each time direction; Spark updates such frames incrementally, so each series costs one sort.
    before = Window.partitionBy(*keys).orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(kept, ignorenulls=True).over(before)
    nxt = F.last(kept, ignorenulls=True).over(after)
    staged = series.withColumn("_p", prev).withColumn("_n", nxt)
    span = (F.col("_n.t") - F.col("_p.t")).cast("double")
    linear = F.col("_p.v") + (F.col("_n.v") - F.col("_p.v")) * (F.col("t") - F.col("_p.t")) / span
    filled = (F.when(~F.col(censored), F.col(value))
              .when(F.col("_p").isNotNull() & F.col("_n").isNotNull(), linear)
              .otherwise(F.coalesce(F.col("_p.v"), F.col("_n.v"))))
    return staged.select(*[c for c in series.columns if c not in (value, censored)], filled.alias(value),
                         F.col(censored).alias("interpolated"))


def gaussian_weights(sigma_vox: float, n: int) -> np.ndarray:
    """An ``n × n`` matrix that blurs one axis with a Gaussian of ``sigma_vox`` voxels, cut at 4 sigma."""
    idx = np.arange(n)
    dist = idx[:, None] - idx[None, :]
    if sigma_vox <= 0:
        return (dist == 0).astype(float)
    weights = np.exp(-0.5 * (dist / sigma_vox) ** 2)
    weights[np.abs(dist) > math.ceil(4 * sigma_vox)] = 0.0
    return weights


def blur_volume(volume: np.ndarray, sigmas) -> np.ndarray:
    """Separable Gaussian blur of a 3-D volume, or of several along a first axis, with NaN outside the mask.

    Normalised convolution: finite voxels are averaged with Gaussian weights over finite neighbours
    only, so the border of the mask does not pull values towards zero; non-finite voxels stay NaN.
    """
    inside = np.isfinite(volume)
    data = np.where(inside, volume, 0.0)
    weight = inside.astype(float)
    for axis, sigma in enumerate(sigmas, volume.ndim - 3):
        m = gaussian_weights(sigma, volume.shape[axis])
        data = np.moveaxis(np.tensordot(m, data, axes=(1, axis)), 0, axis)
        weight = np.moveaxis(np.tensordot(m, weight, axes=(1, axis)), 0, axis)
    with np.errstate(invalid="ignore", divide="ignore"):
        out = data / weight
    out[~inside] = np.nan
    return out


# Values handed to one call of a grouped pandas function when whole frames are batched together.
VALUES_PER_GROUP = 1_000_000


def _key_type(df: DataFrame, key: str) -> str:
    return df.schema[key].dataType.simpleString()


def smooth_frames(voxels: DataFrame, voxel_mm: DataFrame, grid, fwhm_mm: float = 6.0, key: str = "path") -> DataFrame:
    """Blur each frame of each image with a 3-D Gaussian of ``fwhm_mm`` full width at half maximum.

    ``voxels`` is ``(<key>, t, voxel, value)`` and ``voxel_mm`` is ``(<key>, voxel_mm)`` from the
    image headers, where ``key`` identifies the image (its path, or a compact image id); sigma per
    axis is FWHM / 2.355 / voxel size. A group holds consecutive frames of one image, as many as
    fit in about a million values (two frames of a full-resolution brain, a whole small image), so
    each task holds a bounded array and small grids do not pay per-frame overhead.
    """
    nx, ny, nz = grid
    n_vox = nx * ny * nz
    frames_per_group = max(1, VALUES_PER_GROUP // n_vox)
    out_cols = {key: object, "t": "int32", "voxel": "int32", "value": "float64"}
    schema = f"{key} {_key_type(voxels, key)}, t int, voxel int, value double"

    def blur(group, pdf):
        if pdf.empty:
            return _empty(out_cols)
        sizes = pdf["voxel_mm"].iloc[0]
        sigmas = [fwhm_mm * FWHM_TO_SIGMA / float(s) for s in list(sizes)[:3]]
        inside = pdf[(pdf["voxel"] >= 0) & (pdf["voxel"] < n_vox)]
        t_ids, frame = np.unique(inside["t"].to_numpy(), return_inverse=True)
        present = inside["voxel"].to_numpy()
        volumes = np.full((len(t_ids), n_vox), np.nan)
        volumes[frame, present] = inside["value"].to_numpy(dtype=float)
        smoothed = blur_volume(volumes.reshape(-1, nx, ny, nz), sigmas).reshape(volumes.shape)
        return pd.DataFrame({key: group[0], "t": t_ids[frame].astype("int32"), "voxel": present.astype("int32"),
                             "value": smoothed[frame, present]})

    joined = (voxels.select(key, "t", "voxel", "value").join(voxel_mm.select(key, "voxel_mm"), key)
              .withColumn("_frames", (F.col("t") / F.lit(frames_per_group)).cast("int")))
    return joined.groupBy(key, "_frames").applyInPandas(blur, schema)


def _pair_corr(y: np.ndarray) -> np.ndarray:
    """Pearson correlations of the columns of ``y``; NaN for constant or non-finite columns."""
    n = y.shape[0]
    if n < 2:
        return np.full((y.shape[1], y.shape[1]), np.nan)
    constant = np.nanmax(y, axis=0) == np.nanmin(y, axis=0)
    centred = y - y.mean(axis=0)
    ss = (centred * centred).sum(axis=0)
    with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
        r = (centred.T @ centred) / np.sqrt(np.outer(ss, ss))
    bad = constant | ~np.isfinite(ss) | (ss == 0)
    r[bad, :] = np.nan
    r[:, bad] = np.nan
    return np.clip(r, -1.0, 1.0)


def pair_correlations(series: DataFrame, keys) -> DataFrame:
    """Pearson correlation of every parcel pair a < b within each group of ``keys``.

    ``series`` holds ``keys`` plus ``t, parcel, value``, and maybe a boolean ``censored``: such frames are
    not used, yet their parcels still form pairs. A pair is NULL with fewer than two used frames or a
    constant series. One group is one scan, so its matrix is frames × parcels and its output parcels²/2 rows.
    """
    keys = list(keys)
    key_types = {f.name: f.dataType.simpleString() for f in series.schema.fields if f.name in keys}
    schema = ", ".join(f"{k} {key_types[k]}" for k in keys) + ", parcel_a int, parcel_b int, r double"

    def corr(key, pdf):
        t_ids, parcels, y = _wide(pdf)
        if "censored" in pdf:
            y = y[~np.isin(t_ids, pdf.loc[pdf["censored"], "t"])]
        r = _pair_corr(y)
        a, b = np.triu_indices(len(parcels), 1)
        out = pd.DataFrame({"parcel_a": parcels[a].astype("int32"), "parcel_b": parcels[b].astype("int32"),
                            "r": r[a, b]})
        for name, value in zip(keys, key):
            out.insert(keys.index(name), name, value)
        out["r"] = out["r"].where(np.isfinite(out["r"]), None)
        return out

    used = [c for c in ("t", "parcel", "value", "censored") if c in series.columns]
    return series.select(*keys, *used).groupBy(*keys).applyInPandas(corr, schema)


def connectivity_profiles(series: DataFrame, key: str = "path") -> DataFrame:
    """``(<key>, profile)``: the correlations of :func:`pair_correlations` as one array for each table.

    The pair of parcels a < b stands at ``(b - 1) * (b - 2) / 2 + a - 1``; pairs without a correlation are NaN.
    """
    def corr(group, pdf):
        t_ids, parcels, y = _wide(pdf)
        r = _pair_corr(y[~np.isin(t_ids, pdf.loc[pdf["censored"], "t"])])
        whole = np.full((parcels.max(), parcels.max()), np.nan)
        whole[np.ix_(parcels - 1, parcels - 1)] = r
        return pd.DataFrame({key: [group[0]], "profile": [whole[np.tril_indices(len(whole), -1)]]})

    return series.select(key, "t", "parcel", "value", "censored").groupBy(key).applyInPandas(
        corr, f"{key} {series.schema[key].dataType.simpleString()}, profile array<double>")


def mean_connectivity(pairs: DataFrame) -> DataFrame:
    """Per parcel pair: plain mean of the non-NULL correlations over scans, and how many there were."""
    return pairs.groupBy("parcel_a", "parcel_b").agg(F.avg("r").alias("mean_r"), F.count("r").alias("n_scans"))


def interpolate_rows(values: np.ndarray, censored: np.ndarray) -> np.ndarray:
    """Linear interpolation of censored rows of a frames × series matrix from the kept rows.

    Rows before the first or after the last kept row take the nearest kept row.
    """
    kept = np.flatnonzero(~censored)
    if kept.size == 0 or kept.size == len(censored):
        return values.copy()
    filled = values.copy()
    gaps = np.flatnonzero(censored)
    place = np.searchsorted(kept, gaps)
    before, after = kept[np.maximum(place - 1, 0)], kept[np.minimum(place, kept.size - 1)]
    slope = (values[after] - values[before]) / np.maximum(after - before, 1)[:, None]
    filled[gaps] = slope * (gaps - before)[:, None] + values[before]
    return filled


def clean_voxel_blocks(voxels: DataFrame, design: DataFrame, tr: DataFrame, block_size: int, n_voxels: int,
                       fd_max: float = 0.2, low: float = 0.009, high: float = 0.08, key: str = "path",
                       method: str = "butterworth") -> DataFrame:
    """Denoise voxel series block by block: censor, interpolate, band-pass, then regress the design.

    ``voxels`` is ``(<key>, t, voxel, value)``; ``design`` is ``(<key>, t, design, fd)``; ``tr`` is
    ``(<key>, tr_seconds)``, where ``key`` identifies the image. Frames with ``fd`` above ``fd_max`` are censored; censored frames of the
    signal and of the design are filled by linear interpolation so that the band-pass (see
    :func:`bandpass` for ``method``) sees an evenly sampled series; both are filtered alike; the design (with an intercept)
    is fitted on kept frames by minimum-norm least squares; residuals of kept frames are returned.
    Groups are one image's voxels in blocks of ``block_size``, so a task holds frames × block_size
    values however large the grid, and the small design is copied to each block of its image.
    """
    n_blocks = max(1, -(-n_voxels // block_size))
    out_cols = {key: object, "t": "int32", "voxel": "int32", "value": "float64"}
    schema = f"{key} {_key_type(voxels, key)}, t int, voxel int, value double"

    def clean(group, values, rows):
        if values.empty or rows.empty:
            return _empty(out_cols)
        t_ids, voxel_ids, yv = _wide(values, "voxel")
        x, fd = _design_matrix(rows, t_ids)
        usable = np.isfinite(x).all(axis=1) & (x.shape[1] > 0)
        censored = ~usable | (np.nan_to_num(fd, nan=0.0) > fd_max)
        if censored.all():
            return _empty(out_cols)
        inside = np.isfinite(yv).all(axis=0)
        yv = np.where(np.isfinite(yv), yv, 0.0)
        reps = rows["tr_seconds"].dropna()
        rep = float(reps.iloc[0]) if len(reps) else np.nan
        xi = interpolate_rows(np.where(np.isfinite(x), x, 0.0), censored)
        yi = interpolate_rows(yv, censored)
        if np.isfinite(rep) and rep > 0:
            yi, xi = (BAND_FILTERS[method](values, rep, low, high) for values in (yi, xi))
        xi = np.column_stack([np.ones(len(t_ids)), xi])
        resid = fitted_residuals(xi, yi, ~censored)
        resid[:, ~inside] = np.nan
        kept = ~censored
        return _long(group[0], t_ids[kept], voxel_ids, resid[kept], "value", column="voxel", key=key)

    block = (F.col("voxel") / F.lit(block_size)).cast("int")
    left = voxels.select(key, "t", "voxel", "value").withColumn("_block", block).groupBy(key, "_block")
    copies = (design.select(key, "t", "design", "fd").join(tr.select(key, "tr_seconds"), key)
              .withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))))
    return left.cogroup(copies.groupBy(key, "_block")).applyInPandas(clean, schema)
