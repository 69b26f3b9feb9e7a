"""Graph search against exact search, with odd vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from boldframe.llm.neighbour_graph import DEGREE, graph_links, nearest, pool_size, walk


def test_recall_and_odd_vectors(spark):
    vectors = np.random.default_rng(2).standard_normal((600, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[100:130] = vectors[100]
    odd = [(900, None), (920, [0.0] * 16), (940, [float("nan")] * 16), (960, [None] * 16), (None, [1.0] * 16)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = nearest(rows, rows.where("vec_id % 20 = 0").select(F.col("vec_id").alias("query_id"))).collect()
    hits = 0
    for query in range(0, 600, 20):
        product = vectors @ vectors[query]
        product[query] = -np.inf
        best = np.lexsort((np.arange(600), -product.round(9)))[:20]
        mine = [r.vec_id for r in sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)]
        assert len(mine) == 20
        hits += len(set(mine) & set(best.tolist()))
    assert len(found) == 600 and hits >= 0.9 * 600
    assert sorted(r.vec_id for r in found if r.query_id == 100) == list(range(101, 121))


def test_tight_clusters_do_not_end_the_search(spark):
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.standard_normal((16, 12)), 18, axis=0) + 0.01 * rng.standard_normal((288, 12))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest(rows, rows.where("vec_id % 20 = 0").select(F.col("vec_id").alias("query_id"))).collect()
    for query in range(0, 288, 20):
        product = vectors @ vectors[query]
        product[query] = -np.inf
        assert [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query] == np.argsort(-product)[:20].tolist()


def test_no_vectors_give_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert nearest(none, none.select(F.col("vec_id").alias("query_id"))).isEmpty()


def test_walk_goes_on_until_nothing_nearer_turns_up(spark):
    vectors = spark.range(30).select(F.col("id").alias("node"), F.array(F.col("id").cast("double")).alias("vector"))
    links = spark.range(29).select(F.col("id").alias("node"), (F.col("id") + 1).alias("near"))
    wanted = spark.createDataFrame([(0, 0, [1.0])], "query_id long, home long, target array<double>")
    assert {r.near for r in walk(wanted, vectors, links, 3).collect()} == {27, 28, 29}


def test_larger_tables_get_larger_pools():
    assert pool_size(0) == pool_size(50_000) == 128 and pool_size(200_000) > 350


def test_graphs_of_several_parts_find_clusters_spread_over_them(spark):
    rng = np.random.default_rng(8)
    vectors = np.repeat(rng.standard_normal((60, 24)), 25, axis=0) + 0.02 * rng.standard_normal((1500, 24))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest(rows, rows.where("vec_id % 20 = 0").select(F.col("vec_id").alias("query_id")), part_vectors=300).collect()
    hits = 0
    for query in range(0, 1500, 20):
        product = vectors @ vectors[query]
        product[query] = -np.inf
        hits += len({r.vec_id for r in found if r.query_id == query} & set(np.argsort(-product)[:20].tolist()))
    assert len(found) == 1500 and hits >= 0.98 * 1500


def test_only_the_best_of_each_part_leave_it(spark):
    vectors = spark.range(400).select(F.col("id").alias("node"), F.array(F.col("id").cast("double")).alias("vector"))
    links = graph_links(vectors, 4)
    assert links.groupBy("node").count().agg(F.max("count")).first()[0] <= DEGREE + 3
    wanted = spark.createDataFrame([(7, 7, [1.0])], "query_id long, home long, target array<double>")
    best = walk(wanted, vectors, links, 50, parts=4, count=5).collect()
    assert len(best) == 20 and set(range(395, 400)) <= {r.near for r in best}
