"""Numeric steps checked against NumPy written independently here, plus their laws."""

from __future__ import annotations

import numpy as np
import pytest

from boldframe.operators import signal

RNG = np.random.default_rng(7)


def _series_frame(spark, matrices: dict[str, np.ndarray]):
    rows = [(path, t, p + 1, float(m[t, p])) for path, m in matrices.items()
            for t in range(m.shape[0]) for p in range(m.shape[1])]
    return spark.createDataFrame(rows, "path string, t int, parcel int, value double")


def _collect(df, value="value"):
    out = {}
    for r in df.collect():
        out.setdefault(r.path, {})[(r.t, r.parcel)] = r[value]
    return out


def test_bandpass_equals_fourier_mask(spark):
    mats = {"a": RNG.normal(size=(40, 3)), "b": RNG.normal(size=(25, 2))}
    tr = spark.createDataFrame([("a", 2.0), ("b", 0.8)], "path string, tr_seconds double")
    got = _collect(signal.bandpass(_series_frame(spark, mats), tr))
    for path, m in mats.items():
        rep = 2.0 if path == "a" else 0.8
        n = m.shape[0]
        freq = np.array([min(k, n - k) / (n * rep) for k in range(n)])
        keep = (freq >= 0.009) & (freq <= 0.08)
        expected = np.real(np.fft.ifft(np.fft.fft(m, axis=0) * keep[:, None], axis=0))
        for (t, p), v in got[path].items():
            assert v == pytest.approx(expected[t, p - 1], abs=1e-9)
        assert abs(np.mean([v for v in got[path].values()])) < 1e-9  # the mean is removed


def test_regression_residuals_are_orthogonal_to_design(spark):
    n, width = 30, 4
    x = RNG.normal(size=(n, width))
    y = x @ RNG.normal(size=(width, 2)) + RNG.normal(size=(n, 2))
    fd = np.where(np.arange(n) % 7 == 3, 0.9, 0.1)
    series = _series_frame(spark, {"s": y})
    design = spark.createDataFrame([("s", t, [float(v) for v in x[t]], float(fd[t])) for t in range(n)],
                                   "path string, t int, design array<double>, fd double")
    got = _collect(signal.regress_confounds(series, design, fd_max=0.2), "residual")["s"]
    resid = np.array([[got[(t, p)] for p in (1, 2)] for t in range(n)])
    fit = fd <= 0.2
    xi = np.column_stack([np.ones(n), x])
    beta, *_ = np.linalg.lstsq(xi[fit], y[fit], rcond=None)
    np.testing.assert_allclose(resid, y - xi @ beta, atol=1e-9)
    np.testing.assert_allclose(xi[fit].T @ resid[fit], 0.0, atol=1e-8)


def test_rank_deficient_design_uses_minimum_norm(spark):
    n = 5
    x = np.column_stack([np.arange(n, dtype=float)] * 3)  # three equal columns, more than the frames allow
    y = 2.0 * np.arange(n, dtype=float)[:, None] + 1.0
    design = spark.createDataFrame([("s", t, [float(v) for v in x[t]], None) for t in range(n)],
                                   "path string, t int, design array<double>, fd double")
    got = _collect(signal.regress_confounds(_series_frame(spark, {"s": y}), design), "residual")["s"]
    assert all(abs(v) < 1e-9 for v in got.values())


def test_pair_correlations_match_numpy(spark):
    m = RNG.normal(size=(12, 4))
    m[:, 3] = 5.0  # a constant parcel has no correlation
    got = {(r.parcel_a, r.parcel_b): r.r for r in
           signal.pair_correlations(_series_frame(spark, {"s": m}), ["path"]).collect()}
    expected = np.corrcoef(m[:, :3].T)
    assert set(got) == {(a, b) for a in range(1, 5) for b in range(a + 1, 5)}
    for (a, b), r in got.items():
        if b == 4:
            assert r is None
        else:
            assert r == pytest.approx(expected[a - 1, b - 1], abs=1e-12)


def test_interpolation_is_linear_between_kept_frames(spark):
    rows = [("s", 1, t, float(v), c) for t, v, c in
            [(0, 9.0, True), (1, 1.0, False), (2, 50.0, True), (3, 50.0, True), (4, 4.0, False), (5, 7.0, True)]]
    df = spark.createDataFrame(rows, "path string, voxel int, t int, value double, censored boolean")
    got = {r.t: (r.value, r.interpolated) for r in signal.interpolate_censored(df, ["path", "voxel"]).collect()}
    assert got == {0: (1.0, True), 1: (1.0, False), 2: (2.0, True), 3: (3.0, True), 4: (4.0, False), 5: (4.0, True)}


def test_blur_keeps_a_constant_volume_and_the_mask():
    volume = np.full((6, 7, 5), 3.0)
    volume[0, 0, 0] = np.nan
    out = signal.blur_volume(volume, [1.27, 1.27, 1.27])
    assert np.isnan(out[0, 0, 0])
    np.testing.assert_allclose(out[np.isfinite(volume)], 3.0)


def test_smoothing_spreads_a_point_symmetrically(spark):
    grid = (6, 7, 5)
    centre = (2 * 7 + 3) * 5 + 2
    rows = [("img", 0, v, 1.0 if v == centre else 0.0) for v in range(210)]
    voxels = spark.createDataFrame(rows, "path string, t int, voxel int, value double")
    sizes = spark.createDataFrame([("img", [2.0, 2.0, 2.0, 2.0])], "path string, voxel_mm array<double>")
    got = {r.voxel: r.value for r in signal.smooth_frames(voxels, sizes, grid, 6.0).collect()}
    left, right = (2 * 7 + 3) * 5 + 1, (2 * 7 + 3) * 5 + 3  # k = 1 and k = 3 on an axis of 5
    assert got[centre] > got[left] > 0
    assert got[left] == pytest.approx(got[right])


def test_regression_laws_hold_on_the_study_tables(spark):
    from boldframe.plans import common
    from boldframe.plans import signal as signal_jobs
    from tests.conftest import tables_dir

    folder = tables_dir("sf0.01")
    study = common.open_study(spark, folder)
    images = signal_jobs._preproc_images(study)
    design = signal_jobs._image_design(study, images).toPandas()
    resid = signal_jobs.regress_confounds(spark, folder).toPandas()
    assert len(resid) > 0
    checked = 0
    for path, rows in resid.groupby("path"):
        d = design[design.path == path].set_index("t")
        x = {t: np.array(v, dtype=float) for t, v in d["design"].items() if v is not None}
        fit = [t for t, v in x.items() if np.isfinite(v).all() and (np.isnan(d.loc[t, "fd"]) or d.loc[t, "fd"] <= 0.2)]
        for _, series in rows.groupby("parcel"):
            r = series.set_index("t")["residual"]
            values = np.array([r[t] for t in fit], dtype=float)
            if not np.isfinite(values).all():
                continue
            scale = max(1.0, np.abs(values).max())
            assert abs(values.sum()) <= 1e-6 * scale * len(fit)
            design_rows = np.array([x[t] for t in fit])
            dots = design_rows.T @ values
            norms = np.abs(design_rows).sum(axis=0) * scale
            assert np.all(np.abs(dots) <= 1e-6 * np.maximum(norms, 1.0))
            checked += 1
    assert checked > 0


def test_volumes_are_blurred_together():
    volumes = np.random.default_rng(4).standard_normal((5, 4, 3, 6))
    volumes[2, 1] = np.nan
    together = signal.blur_volume(volumes, (0.5, 1.0, 2.0))
    for volume, blurred in zip(volumes, together):
        assert blurred == pytest.approx(signal.blur_volume(volume, (0.5, 1.0, 2.0)), nan_ok=True)
