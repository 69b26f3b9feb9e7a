"""Comparisons of whole scans by their connectivity.

A scan's profile is one array with the correlation of every parcel pair. Pair numbers do not depend on the number of
parcels: the pair a < b, counted from 0, has the number b * (b - 1) / 2 + a. Work on many scans goes through matrix
products and running moments over these arrays, so there is never a row for each scan and pair, or for two scans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boldframe.session import materialize

SCAN = ["subject", "session", "run"]
# Numbers in the profiles that one side of a block comparison holds at most, about.
BLOCK_VALUES = 2_000_000
# Scans on each side whose similarities are held at once.
SQUARE_SCANS = 1024
MIN_SHARED = 3
DIGITS = 12
PAIRS_PER_SLICE = 4096

CLOSEST = "subject string, session string, run int, same_best double, other_best double, closest_subject string"


def profile_matrix(profiles) -> np.ndarray:
    """Profiles as rows, as wide as the longest; absent and undefined correlations are NaN."""
    profiles = [np.array(profile if profile is not None else [], float) for profile in profiles]
    matrix = np.full((len(profiles), max(map(len, profiles), default=0)), np.nan)
    for row, profile in zip(matrix, profiles):
        row[:len(profile)] = profile
    return matrix


def shared_correlations(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pearson correlation of every row of ``left`` with every row of ``right`` over the columns that both have.

    NaN with fewer than ``MIN_SHARED`` shared columns or where a row is constant over them. Six matrix products give
    all sums; only where these leave almost no variance is the pair of rows looked at itself. Values are rounded to
    ``DIGITS`` places, so that equal similarities are equal whatever the order of the sums.
    """
    sides = []
    for rows in (left, right):
        known = np.isfinite(rows)
        counts = np.maximum(known.sum(axis=1, keepdims=True), 1)
        centred = np.where(known, rows - np.where(known, rows, 0).sum(axis=1, keepdims=True) / counts, 0)
        varies = np.where(known, rows, -np.inf).max(axis=1, initial=-np.inf) > np.where(known, rows, np.inf).min(axis=1, initial=np.inf)
        sides.append((known.astype(float), centred, varies))
    (in_left, x, left_varies), (in_right, y, right_varies) = sides
    n = in_left @ in_right.T
    sum_x, sum_y = x @ in_right.T, in_left @ y.T
    square_x, square_y = (x * x) @ in_right.T, in_left @ (y * y).T
    with np.errstate(invalid="ignore", divide="ignore"):
        spread_x, spread_y = square_x - sum_x ** 2 / n, square_y - sum_y ** 2 / n
        found = (x @ y.T - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
        is_clear = (spread_x > 1e-9 * square_x) & (spread_y > 1e-9 * square_y)
    defined = (n >= MIN_SHARED) & left_varies[:, None] & right_varies
    found[~defined] = np.nan
    for i, j in np.argwhere(defined & ~is_clear):
        shared = np.isfinite(left[i]) & np.isfinite(right[j])
        a, b = left[i, shared], right[j, shared]
        found[i, j] = np.corrcoef(a, b)[0, 1] if np.ptp(a) > 0 and np.ptp(b) > 0 else np.nan
    return np.clip(found, -1, 1).round(DIGITS)


def best_matches(scans: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """For each of ``scans``, the best similarity to another scan of its subject and to one of another, among ``others``.

    Similarities are looked at in squares of ``SQUARE_SCANS`` scans a side, so that memory does not grow with all pairs.
    """
    # Numbers for equal subjects (in text order) and for equal scans, over both sides.
    both = pd.concat([scans[SCAN], others[SCAN]])
    subjects, names = pd.factorize(both["subject"], sort=True, use_na_sentinel=False)
    keys = both.groupby(SCAN, dropna=False, sort=False).ngroup().to_numpy()
    (subject, other), (own, key) = ((codes[:len(scans)], codes[len(scans):]) for codes in (subjects, keys))
    same, best = np.full(len(scans), -np.inf), np.full(len(scans), -np.inf)
    closest = np.full(len(scans), len(names))
    for rows in _squares(len(scans)):
        left = profile_matrix(scans["profile"].iloc[rows])
        for columns in _squares(len(others)):
            found = shared_correlations(*_equally_wide(left, profile_matrix(others["profile"].iloc[columns])))
            found[np.isnan(found)] = -np.inf
            is_same = subject[rows, None] == other[columns]
            among_same = np.where(is_same & (own[rows, None] != key[columns]), found, -np.inf)
            same[rows] = np.maximum(same[rows], among_same.max(axis=1, initial=-np.inf))
            found[is_same] = -np.inf
            top = found.max(axis=1, initial=-np.inf)
            first = np.where((found == top[:, None]) & (top > -np.inf)[:, None], other[columns], len(names)).min(axis=1, initial=len(names))
            closest[rows] = np.where(top > best[rows], first, np.where(top == best[rows], np.minimum(first, closest[rows]), closest[rows]))
            best[rows] = np.maximum(best[rows], top)
    return scans[SCAN].assign(same_best=np.where(same > -np.inf, same, None), other_best=np.where(best > -np.inf, best, None),
                              closest_subject=np.append(np.asarray(names, object), None)[closest])


def _squares(count: int) -> list[slice]:
    return [slice(start, start + SQUARE_SCANS) for start in range(0, count, SQUARE_SCANS)]


def _equally_wide(*matrices: np.ndarray) -> list[np.ndarray]:
    width = max(matrix.shape[1] for matrix in matrices)
    return [np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])), constant_values=np.nan) for matrix in matrices]


def closest_scans(profiles: DataFrame) -> DataFrame:
    """Every scan (``subject``, ``session``, ``run``, ``profile``) compared with all others.

    Returns for each scan its greatest similarity to another scan of its subject (``same_best``) and to one of any other
    subject (``other_best``, with the first such subject in text order), NULL where there is none. ``suspect`` is true for
    a scan closer to another subject than to its own. Scans are dealt into blocks and each two blocks meet in one task,
    which gives one row for each scan, not for two scans.
    """
    keys = materialize(profiles.select(*SCAN, "profile"), "profiles")
    n_scans, longest = keys.agg(F.count("*"), F.max(F.size("profile"))).first()
    n_blocks = max(1, -(-n_scans * max(longest or 1, 1) // BLOCK_VALUES))
    dealt = keys.withColumn("block", F.pmod(F.xxhash64(*SCAN), F.lit(n_blocks)).cast("int"))
    copies = dealt.withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        first = tile["block"] == tile["block"].min()
        if first.all():
            return best_matches(tile, tile) if (tile["block"] == tile["partner"]).all() else tile[SCAN].iloc[:0].assign(
                same_best=None, other_best=None, closest_subject=None)
        return pd.concat([best_matches(tile[first], tile[~first]), best_matches(tile[~first], tile[first])])

    tiles = copies.groupBy(F.least("block", "partner"), F.greatest("block", "partner")).applyInPandas(compare, CLOSEST)
    # The least pair of (negative similarity, subject) has the best similarity and, of equals, the first subject.
    closest = F.min(F.when(F.col("other_best").isNotNull(), F.struct(-F.col("other_best"), "closest_subject")))
    found = tiles.groupBy(*SCAN).agg(F.max("same_best").alias("same_best"), closest.alias("closest"))
    all_scans = keys.select(*SCAN).join(found, SCAN, "left").select(
        *SCAN, "same_best", (-F.col("closest.col1")).alias("other_best"), F.col("closest.closest_subject"))
    return all_scans.withColumn("suspect", F.coalesce(F.col("other_best") > F.col("same_best"), F.lit(False)))


# Rows of a moments array: number of scans, means, centred sums of squares and products, then least and greatest values.
N, MEAN_X, MEAN_Y, XX, YY, XY, LOW_X, HIGH_X, LOW_Y, HIGH_Y = range(10)


def moments_of(profiles: np.ndarray, measure: np.ndarray) -> np.ndarray:
    """Joint moments of each column of ``profiles`` with ``measure`` over the rows that have both."""
    known = np.isfinite(profiles) & np.isfinite(measure)[:, None]
    n = known.sum(axis=0)
    x, y = np.where(known, profiles, 0), np.where(known, np.nan_to_num(measure)[:, None], 0)
    means = [side.sum(axis=0) / np.maximum(n, 1) for side in (x, y)]
    dx, dy = (np.where(known, side - mean, 0) for side, mean in zip((x, y), means))
    ends = [end for side in (x, y) for end in (np.where(known, side, np.inf).min(axis=0, initial=np.inf),
                                         np.where(known, side, -np.inf).max(axis=0, initial=-np.inf))]
    return np.stack([n, *means, (dx * dx).sum(axis=0), (dy * dy).sum(axis=0), (dx * dy).sum(axis=0), *ends])


def merged_moments(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Moments of both sets of scans together; the shorter array counts as having no scans beyond its end."""
    width = max(one.shape[1], two.shape[1])
    nothing = moments_of(np.zeros((0, width)), np.zeros(0))
    one, two = (np.concatenate([some, nothing[:, some.shape[1]:]], axis=1) for some in (one, two))
    n = one[N] + two[N]
    share = two[N] / np.maximum(n, 1)
    dx, dy = two[MEAN_X] - one[MEAN_X], two[MEAN_Y] - one[MEAN_Y]
    between = one[N] * share
    return np.stack([n, one[MEAN_X] + dx * share, one[MEAN_Y] + dy * share, one[XX] + two[XX] + dx * dx * between,
                     one[YY] + two[YY] + dy * dy * between, one[XY] + two[XY] + dx * dy * between,
                     np.minimum(one[LOW_X], two[LOW_X]), np.maximum(one[HIGH_X], two[HIGH_X]),
                     np.minimum(one[LOW_Y], two[LOW_Y]), np.maximum(one[HIGH_Y], two[HIGH_Y])])


def correlation_with_measure(profiles: DataFrame) -> DataFrame:
    """For each atlas and parcel pair, the correlation over scans of the pair's value with a measure of the scan.

    ``profiles`` holds ``atlas``, ``profile`` and ``measure``. ``n_scans`` counts the scans with both; ``r`` is NULL for
    fewer than ``MIN_SHARED`` scans or where either is constant. Each task keeps one array of moments for each atlas,
    and these are merged in slices, so a shuffle carries one number for each task and pair, not for each scan and pair.
    """
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            rows = batch.to_pandas()
            measures = rows["measure"].to_numpy(float)
            for atlas, at in rows.groupby("atlas").indices.items():
                own = moments_of(profile_matrix(rows["profile"].iloc[at]), measures[at])
                totals[atlas] = merged_moments(totals[atlas], own) if atlas in totals else own
        for atlas, moments in totals.items():
            starts = range(0, moments.shape[1], PAIRS_PER_SLICE)
            yield pa.record_batch([
                pa.array([atlas] * len(starts), pa.string()), pa.array(starts, pa.int64()),
                pa.array([moments[:, at:at + PAIRS_PER_SLICE].ravel() for at in starts], pa.list_(pa.float64()))],
                names=["atlas", "first_pair", "moments"])

    def merge(key, parts: pd.DataFrame) -> pd.DataFrame:
        total = moments_of(np.zeros((0, 0)), np.zeros(0))
        for moments in parts["moments"]:
            total = merged_moments(total, np.asarray(moments, float).reshape(10, -1))
        varies = (total[N] >= MIN_SHARED) & (total[HIGH_X] > total[LOW_X]) & (total[HIGH_Y] > total[LOW_Y])
        with np.errstate(invalid="ignore", divide="ignore"):
            r = np.clip(total[XY] / np.sqrt(total[XX] * total[YY]), -1, 1)
        number = key[1] + np.arange(total.shape[1])
        later = ((1 + np.sqrt(1 + 8 * number.astype(float))) / 2).astype(np.int64)
        return pd.DataFrame({"atlas": key[0], "parcel_a": number - later * (later - 1) // 2 + 1, "parcel_b": later + 1,
                             "n_scans": total[N].astype(np.int64), "r": np.where(varies, r, None)})

    partial = profiles.where(F.size("profile") > 0).select("atlas", "profile", "measure").mapInArrow(
        reduce, "atlas string, first_pair long, moments array<double>")
    return partial.groupBy("atlas", "first_pair").applyInPandas(
        merge, "atlas string, parcel_a int, parcel_b int, n_scans long, r double")
