"""Band-pass filters against their known frequency response, and the whole cleaning of a signal known beforehand."""

from __future__ import annotations

import numpy as np
import pytest

from boldframe.operators import signal

TR, LOW, HIGH = 2.0, 0.009, 0.08


def _amplitude(frequency: float, method: str) -> float:
    t = TR * np.arange(3000)
    wave = np.column_stack([np.sin(2 * np.pi * frequency * t), np.cos(2 * np.pi * frequency * t)])
    middle = signal.BAND_FILTERS[method](wave, TR, LOW, HIGH)[1000:2000]
    # Both phases together give the gain; a shift in time would turn one into the other.
    assert abs(np.mean(middle[:, 0] * wave[1000:2000, 1])) < 5e-3
    return float(np.sqrt(np.mean((middle ** 2).sum(axis=1))))


@pytest.mark.parametrize("frequency", [0.002, 0.005, 0.009, 0.02, 0.05, 0.08, 0.12, 0.2])
def test_butterworth_gain(frequency):
    """Filtering twice squares the gain 1 / (1 + x^4), where x is the distance from the band's centre in band widths."""
    low, high, at = (np.tan(np.pi * f * TR) for f in (LOW, HIGH, frequency))
    x = (at * at - low * high) / (at * (high - low))
    assert _amplitude(frequency, "butterworth") == pytest.approx(1 / (1 + x ** 4), abs=5e-3)


def test_constants_and_short_series():
    for method in signal.BAND_FILTERS:
        assert np.allclose(signal.BAND_FILTERS[method](np.full((80, 2), 700.0), TR, LOW, HIGH), 0, atol=1e-6)
    for n in (1, 2, 5):
        assert np.isfinite(signal.butterworth_filter(np.random.default_rng(n).normal(size=(n, 3)), TR, LOW, HIGH)).all()


@pytest.mark.parametrize("method", ["butterworth", "fourier"])
def test_a_known_signal_comes_out_clean(spark, method):
    rng = np.random.default_rng(9)
    n, t = 400, np.arange(400)
    known = 3 * np.sin(2 * np.pi * 0.03 * TR * t)
    motion = np.cumsum(rng.normal(size=(n, 2)), axis=0)
    fd = np.where(rng.random(n) < 0.05, 1.0, 0.1)
    seen = known[:, None] + motion @ rng.normal(size=(2, 4)) * 5 + 800 + np.where(fd > 0.2, 500.0, 0)[:, None]
    voxels = spark.createDataFrame([("a", int(i), v, float(seen[i, v])) for i in t for v in range(4)], "path string, t int, voxel int, value double")
    design = spark.createDataFrame([("a", int(i), motion[i].tolist(), float(fd[i])) for i in t], "path string, t int, design array<double>, fd double")
    times = spark.createDataFrame([("a", TR)], "path string, tr_seconds double")
    found = signal.clean_voxel_blocks(voxels, design, times, 3, 4, method=method).toPandas()
    assert set(found["t"]) == set(t[fd <= 0.2])
    for _, one in found.groupby("voxel"):
        assert np.corrcoef(one["value"], known[one["t"]])[0, 1] > 0.97
