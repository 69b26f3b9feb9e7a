"""Approximate nearest neighbours by inner product, on graphs that NN-descent builds.

Vectors are dealt at random into parts of bounded size, and each part gets a graph of its own. Neighbours from a few
random partitions of space start it; then it improves itself, since neighbours of neighbours are likely neighbours.
Every query walks every part's graph greedily, from a vector's neighbours to theirs, until nothing nearer turns up,
and the best of all parts are its answer. So each vector is shuffled a few times however large its neighbourhood is,
and only a part's best few leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boldframe.llm.columns import corpus_table
from boldframe.session import materialize

NEAREST = 20
PART_VECTORS = 16_000
# With so many parts, parts grow instead, up to the larger size.
MANY_PARTS = 64
LARGE_PART = 64_000
PART_QUERIES = 50_000
DEGREE = 40
FAN = 12
PARTITIONS = 6
BLOCK = 2_000
DESCENT_ROUNDS = 2
POOL = 128
POOL_VECTORS = 50_000
POOL_GROWTH = 0.8
FAR_LINKS = (0.382, 0.764)
PLANES = 16
STARTS = 4
STEP = 8
ROWS = 512
SEED = 5


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (floats or doubles) of the rows that take part, each id once.

    Left out are rows without an id, vectors that are null, empty, zero or hold a null or non-finite number, and
    those of another length than most.
    """
    kind = "array<float>" if rows.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = rows.where("vec_id is not null and size(embedding) > 0").select("vec_id", F.col("embedding").cast(kind).alias("vector")).where(
        finite & F.exists("vector", lambda x: x != 0))
    lengths = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return usable.where(F.size("vector") == (lengths["length"] if lengths else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def part_count(count: int, part_vectors: int = PART_VECTORS) -> int:
    """Into how many parts ``count`` vectors are dealt."""
    return max(1, min(-(-count // part_vectors), MANY_PARTS), -(-count // LARGE_PART))


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("node"), F.lit(parts)).cast("int").alias("part")


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def _sides(vectors: np.ndarray, planes: int) -> np.ndarray:
    """For each random partition of space, the cell of each vector: on which side of each plane it lies."""
    normals = np.random.default_rng(SEED).standard_normal((PARTITIONS, vectors.shape[1], planes)).astype(np.float32)
    return np.stack([(vectors @ normal > 0) @ (1 << np.arange(planes)) for normal in normals])


def _block_neighbours(vectors: np.ndarray) -> np.ndarray:
    """For each vector, the nearest in its block of each partition, where a block holds vectors of close cells."""
    blocks = -(-len(vectors) // BLOCK)
    width = min(DEGREE, len(vectors) // blocks - 1)
    found = np.zeros((len(vectors), 0), np.int32)
    for cells in _sides(vectors, PLANES)[:PARTITIONS if blocks > 1 else 1]:
        near = np.zeros((len(vectors), width), np.int32)
        for block in np.array_split(np.argsort(cells, kind="stable").astype(np.int32), blocks):
            cost = -(vectors[block] @ vectors[block].T)
            np.fill_diagonal(cost, np.inf)
            near[block] = block[np.argpartition(cost, width - 1, axis=1)[:, :width]]
        found = np.concatenate([found, near], axis=1)
    return found


def _nearest_offered(vectors: np.ndarray, offers) -> np.ndarray:
    """The ``DEGREE`` nearest of the neighbours that ``offers`` gives for a slice of vectors, nearest first."""
    width = min(DEGREE, len(vectors) - 1)
    best = np.zeros((len(vectors), width), np.int32)
    for rows in np.array_split(np.arange(len(vectors)), -(-len(vectors) // ROWS)):
        ids = np.sort(offers(rows), axis=1)
        cost = -np.matmul(vectors[ids], vectors[rows][:, :, None])[:, :, 0]
        cost[:, 1:][ids[:, 1:] == ids[:, :-1]] = np.inf
        cost[ids == rows[:, None]] = np.inf
        best[rows] = np.take_along_axis(ids, np.argsort(cost, axis=1)[:, :width], axis=1)
    return best


def _backward(near: np.ndarray) -> np.ndarray:
    """As many vectors that name each one as a neighbour as it names itself; itself where there are fewer."""
    count, width = near.shape
    order = np.argsort(near.T.ravel(), kind="stable")
    named = near.T.ravel()[order]
    place = np.arange(len(named)) - np.searchsorted(named, named)
    found = np.repeat(np.arange(count, dtype=np.int32)[:, None], width, axis=1)
    kept = place < width
    found[named[kept], place[kept]] = order[kept] % count
    return found


def graph_links(nodes: DataFrame, parts: int) -> DataFrame:
    """``node`` and ``near``: each node's neighbours in its part's graph, and a few places far away.

    The far links join all nodes of a part into one ring, so that from any node every other one can be reached.
    """
    def link(part: pa.Table) -> pa.Table:
        ids, vectors = part.column("node").to_numpy(), _matrix(part.column("vector")).astype(np.float32)
        steps = np.array([1, *(int(share * len(ids)) for share in FAR_LINKS)])
        near = (np.arange(len(ids))[:, None] + steps) % len(ids)
        if len(ids) > 1:
            start = _block_neighbours(vectors)
            found = _nearest_offered(vectors, lambda rows: np.concatenate([start[rows], near[rows]], axis=1))
            for _ in range(DESCENT_ROUNDS):
                around = np.concatenate([found[:, :FAN], _backward(found[:, :FAN])], axis=1)
                found = _nearest_offered(vectors, lambda rows: np.concatenate(
                    [found[rows], around[around[rows]].reshape(len(rows), -1)], axis=1))
            near = np.concatenate([found, near], axis=1)
        return pa.table({"node": np.repeat(ids, near.shape[1]), "near": ids[near.ravel()]})

    return nodes.select(_part(parts), "node", "vector").groupBy("part").applyInArrow(link, "node long, near long").where("node <> near")


def pool_size(count: int) -> int:
    """How many vectors a query keeps while it walks among ``count``: with so many, recall stays level as tables grow."""
    return int(np.ceil(POOL * max(1.0, count / POOL_VECTORS) ** POOL_GROWTH))


def _walk(vectors: np.ndarray, links: np.ndarray, targets: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` nearest vectors that each target meets, when it looks at the links of the nearest ones first."""
    count = len(vectors)
    kept = np.zeros((len(targets), min(size, count)), np.int64)
    cost, is_open = np.full(kept.shape, np.inf, np.float32), np.zeros(kept.shape, bool)
    seen = np.zeros(len(targets) * count, bool)
    rows, ahead = np.repeat(np.arange(len(targets)), starts.shape[1]), starts.ravel()
    while len(rows):
        fresh = rows * count + ahead
        fresh = np.sort(fresh[~seen[fresh]])
        fresh = fresh[np.diff(fresh, prepend=-1) != 0]
        seen[fresh] = True
        row, node = np.divmod(fresh, count)
        offered = -np.einsum("ij,ij->i", vectors[node], targets[row])
        nearer = offered < cost[row, -1]
        touched, first, counts = np.unique(row[nearer], return_index=True, return_counts=True)
        # One line for each target with something nearer: what it keeps, then what is new.
        line, place = np.repeat(np.arange(len(touched)), counts), np.arange(nearer.sum()) - np.repeat(first, counts)
        shape = len(touched), counts.max(initial=0)
        new_node, new_cost = np.zeros(shape, np.int64), np.full(shape, np.inf, np.float32)
        new_node[line, place], new_cost[line, place] = node[nearer], offered[nearer]
        both = np.concatenate([cost[touched], new_cost], axis=1)
        order = np.argsort(both, axis=1)[:, :kept.shape[1]]
        cost[touched] = np.take_along_axis(both, order, axis=1)
        for state, new in ((kept, new_node), (is_open, np.isfinite(new_cost))):
            state[touched] = np.take_along_axis(np.concatenate([state[touched], new], axis=1), order, axis=1)
        row, place = np.nonzero(is_open & (np.cumsum(is_open, axis=1) <= STEP))
        is_open[row, place] = False
        rows, ahead = np.repeat(row, links.shape[1]), links[kept[row, place]].ravel()
    return np.where(np.isfinite(cost), kept, -1)


def walk(wanted: DataFrame, vectors: DataFrame, links: DataFrame, size: int, parts: int = 1, count: int | None = None) -> DataFrame:
    """``query_id``, ``near`` and ``cost`` of the nearest nodes that each query meets on the graph of each part.

    A query keeps ``size`` nodes and looks at the neighbours of each, until all have been looked at; the ``count`` best
    are returned, or all. It starts at its ``home``, in the part that has it, and at nodes on the same side of
    random planes, among which are members of any tight cluster around it. Costs are exact, in double precision.
    """
    slices = max(1, -(-wanted.count() // PART_QUERIES))
    kind = vectors.schema["vector"].dataType
    graph = vectors.select(_part(parts), "node", F.lit(None).cast("long").alias("near"), "vector").union(
        links.select(_part(parts), "node", "near", F.lit(None).cast(kind).alias("vector")))
    graph = graph.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    asked = wanted.select("query_id", "home", "target", F.pmod(F.xxhash64("query_id"), F.lit(slices)).cast("int").alias("slice"),
                          F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def search(part: pa.Table, queries: pa.Table) -> pa.Table:
        is_link = part.column("near").is_valid()
        rows, edges = part.filter(pc.invert(is_link)).sort_by("node"), part.filter(is_link).sort_by("node")
        found = {"query_id": [np.zeros(0, np.int64)], "near": [np.zeros(0, np.int64)], "cost": [np.zeros(0)]}
        if rows.num_rows and queries.num_rows:
            ids, exact = rows.column("node").to_numpy(), _matrix(rows.column("vector"))
            near = exact.astype(np.float32)
            source, end = (np.searchsorted(ids, edges.column(c).to_numpy()) for c in ("node", "near"))
            place = np.arange(len(source)) - np.searchsorted(source, source)
            ahead = np.repeat(np.arange(len(ids))[:, None], place.max(initial=0) + 1, axis=1)
            ahead[source, place] = end
            cells = _sides(near, PLANES)
            by_cell = np.argsort(cells, axis=1)
            for start in range(0, queries.num_rows, ROWS):
                some = queries.slice(start, ROWS)
                target, home = _matrix(some.column("target")), some.column("home").to_numpy()
                at = np.minimum(np.searchsorted(ids, home), len(ids) - 1)
                starts = [np.where(ids[at] == home, at, 0)[:, None]]
                for cell, order, own in zip(cells, by_cell, _sides(target.astype(np.float32), PLANES)):
                    first = np.searchsorted(cell[order], own)[:, None] + np.arange(STARTS) - 1
                    starts.append(order[np.clip(first, 0, len(ids) - 1)])
                kept = _walk(near, ahead, target.astype(np.float32), np.concatenate(starts, axis=1), size)
                cost = np.zeros(kept.shape)
                for i in range(target.shape[1]):
                    cost -= target[:, i, None].astype(float) * exact[kept, i]
                cost[kept < 0] = np.inf
                order = np.lexsort([ids[kept], cost], axis=1)[:, :count]
                kept, cost = (np.take_along_axis(values, order, axis=1) for values in (kept, cost))
                row, column = np.nonzero(kept >= 0)
                found["query_id"].append(some.column("query_id").to_numpy()[row])
                found["near"].append(ids[kept[row, column]])
                found["cost"].append(cost[row, column])
        return pa.table({name: np.concatenate(values) for name, values in found.items()})

    return graph.groupBy("part", "slice").cogroup(asked.groupBy("part", "slice")).applyInArrow(
        search, "query_id long, near long, cost double")


def nearest(rows: DataFrame, queries: DataFrame, count: int = NEAREST, part_vectors: int = PART_VECTORS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score``: the ``count`` nearest found for each ``query_id`` of ``queries``.

    The score is the exact inner product in double precision. Equal vectors are one node of the graph, and
    ties go to the smaller id. Queries whose vector takes no part, and empty tables, give no rows.
    """
    same = Window.partitionBy("content", "vector").orderBy("vec_id")
    ranked = usable_vectors(rows).withColumn("content", F.xxhash64("vector")).withColumn("copy", F.row_number().over(same)).withColumn(
        "node", F.first("vec_id").over(same))
    members = materialize(ranked.drop("content"), "members")
    nodes = members.where("copy = 1").select("node", "vector")
    total = nodes.count()
    parts = part_count(total, part_vectors)
    links = materialize(graph_links(nodes, parts), "graph")

    wanted = queries.select("query_id").distinct().join(members, F.col("query_id") == F.col("vec_id")).select(
        "query_id", F.col("node").alias("home"), F.col("vector").alias("target"))
    # The query itself is one of its own node's members, hence one more than wanted.
    pool = walk(materialize(wanted, "queries"), nodes, links, pool_size(total // parts), parts, count + 1)
    copies = members.where(F.col("copy") <= count + 1).select("node", "vec_id")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy("cost", "near"))
    found = pool.withColumn("place", best).where(F.col("place") <= count + 1).join(copies, F.col("near") == F.col("node"))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("cost", "vec_id"))
    return found.where("vec_id <> query_id").withColumn("rank", order).where(F.col("rank") <= count).select(
        "query_id", "rank", "vec_id", (-F.col("cost")).alias("score"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth id."""
    rows = corpus_table(spark, tables_dir, "embeddings")
    return nearest(rows, rows.where("vec_id % 20 = 0").select(F.col("vec_id").alias("query_id")))
