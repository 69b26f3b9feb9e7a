"""Rejected visits, strict sidecars, smallest regression coefficients and the account of exported images."""

from __future__ import annotations

import numpy as np

from boldframe.functions.entities import declared_entity
from boldframe.operators import signal
from boldframe.sources.sidecars import parse_sidecars


def test_text_around_a_sidecar_is_not_json(spark):
    bodies = {'{"Name":"x"}': "ok", '\ufeff {"Name":"x"} ': "ok", '{"Name":"x"}, "y": 1': "bad_json", '{"Name":"x"}, 1': "bad_json",
              '{"Name":"x"}]': "bad_json", '{"Name":"x"} {': "bad_json", "": "bad_json", "{'Name':'x'}": "bad_json", '{"Name":': "bad_json"}
    docs = spark.createDataFrame([(body, body) for body in bodies], "path string, body string")
    assert {row.path: row.status for row in parse_sidecars(docs).collect()} == bodies


def test_dependent_columns_get_the_smallest_coefficients():
    rng = np.random.default_rng(2)
    base = rng.normal(size=(50, 4)) * [1, 20, 0.5, 3]
    x = np.column_stack([np.ones(50), base, base[:, 0] + 2 * base[:, 1], base[:, 2], np.zeros(50)])
    y = rng.normal(size=(50, 3)) * 100
    kept = np.arange(50) % 5 > 0
    x[~kept, 5] += 7
    expected = y - x @ (np.linalg.pinv(x[kept], rcond=1e-12) @ y[kept])
    assert np.allclose(signal.fitted_residuals(x, y, kept), expected, atol=1e-8)
    few = np.arange(50) < 3
    assert np.allclose(signal.fitted_residuals(x, y, few), y - x @ (np.linalg.pinv(x[few], rcond=1e-12) @ y[few]), atol=1e-8)
    # A column of very small numbers is not taken for a dependent one.
    x = np.column_stack([np.ones(50), 1e6 * base[:, 0], 1e-9 * base[:, 1]])
    assert np.allclose(signal.fitted_residuals(x, x[:, 2:] * 1e9 + 1, kept), 0, atol=1e-6)


def test_declared_entities(spark):
    names = {"den-1_x.gii": "1", "sub-1_den-32k_den-9_x": "32k", "acq-subden-9_x": None, "x_DEN-1": None}
    table = spark.createDataFrame([(name,) for name in names], "name string")
    found = table.select("name", declared_entity("name", "den-([a-zA-Z0-9]+)").alias("value"))
    assert {row.name: row.value for row in found.collect()} == names
    zeros = spark.createDataFrame([("cohort-007_a",), ("b_cohort-0",), ("cohort-x",)], "name string")
    assert [row[0] for row in zeros.select(declared_entity("name", "cohort-([0-9]+)", "int")).collect()] == ["7", "0", None]
