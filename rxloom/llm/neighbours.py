"""Approximate nearest neighbours by inner product, from pruned search graphs.

The vectors are dealt into shards of bounded size.  Each shard gets a directed
graph: a greedy search for a vector proposes its neighbours, and robust pruning
keeps those that lead in different directions (a neighbour drops out when one
already kept is closer to it, by the factor ``SLACK``, than the vector itself).
A query runs a beam search in every shard, in blocks of queries, and the best of
all shards are its result.  Equal vectors are one node with several ids, since no
direction leads from one copy to another.

One added coordinate turns the largest inner product into the smallest distance.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rxloom.llm.common import read, staged

NEIGHBOURS = 20
SHARD_ROWS = 6_000
QUERY_ROWS = 2_048
DEGREE = 32
BUILD_BEAM = 64
SEARCH_BEAM = 128
BATCH = 512
#: Nodes whose neighbours one step of a search looks at.
EXPANDED = 4
SLACK = 1.2
NONE = -1


def _distances(points: np.ndarray, at: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Squared distances of each row of ``at`` to its row of ``ids``; infinite where there is none.

    They come from differences: beside a much longer vector all others lie so close
    together that nothing would be left of 2 - 2xy.
    """
    apart = points[ids]
    apart -= at[:, None]
    far = np.einsum("qcd,qcd->qc", apart, apart, optimize=False)
    far[ids == NONE] = np.inf
    return far


def _against_product(vectors: np.ndarray, at: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Inner products with the sign turned, which order the nodes as their distances do; infinite where there is none."""
    far = -np.einsum("qcd,qd->qc", vectors[ids], at, optimize=False)
    far[ids == NONE] = np.inf
    return far


def beam_search(points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int,
                measure: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray] = _distances
                ) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` closest nodes that greedy searches from ``start`` reach, and how far they are, nearest first."""
    n = len(queries)
    row = np.arange(n)[:, None]
    ids = np.full((n, beam), NONE, np.int32)
    ids[:, 0] = start
    far = measure(points, queries, ids)
    seen = np.zeros((n, len(points) + 1), bool)  # the last column stands for no node
    seen[:, [start, NONE]] = True
    done = np.zeros((n, beam), bool)
    while True:
        waiting = np.where(done, np.inf, far)
        order = np.argpartition(waiting, EXPANDED - 1, axis=1)[:, :EXPANDED] if beam > EXPANDED else np.argsort(waiting)
        live = np.isfinite(np.take_along_axis(waiting, order, 1))
        if not live.any():
            break
        done[row, order] = True
        found = np.where(live[:, :, None], graph[np.take_along_axis(ids, order, 1)], NONE).reshape(n, -1)
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = NONE
        found[seen[row, found]] = NONE
        seen[row, found] = True
        ids = np.concatenate([ids, found], 1)
        far = np.concatenate([far, measure(points, queries, found)], 1)
        done = np.concatenate([done, found == NONE], 1)
        best = np.argpartition(far, beam - 1, axis=1)[:, :beam]
        ids, far, done = ids[row, best], far[row, best], done[row, best]
    order = np.argsort(far, axis=1, kind="stable")
    return ids[row, order], far[row, order]


def robust_prune(points: np.ndarray, nodes: np.ndarray, ids: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Up to ``degree`` diverse neighbours for each node from its candidates.

    All is measured from the node, so the precision does not depend on how close the candidates are.
    """
    n = len(nodes)
    row = np.arange(n)
    ids = np.where(ids == nodes[:, None], NONE, ids)
    ids = np.sort(ids, axis=1)
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = NONE
    places = points[ids]
    places -= points[nodes][:, None]
    sizes = np.einsum("ncd,ncd->nc", places, places, optimize=False)
    far = np.where(ids == NONE, np.inf, sizes)
    kept = np.full((n, degree), NONE, np.int32)
    left = far.copy()
    for k in range(degree):
        pick = left.argmin(1)
        live = np.isfinite(left[row, pick])
        if not live.any():
            break
        kept[live, k] = ids[row, pick][live]
        between = sizes + sizes[row, pick][:, None] - 2.0 * np.einsum("ncd,nd->nc", places, places[row, pick], optimize=False)
        left[slack * np.maximum(between, 0.0) <= far] = np.inf
        left[row, pick] = np.inf
    return kept


def build_graph(points: np.ndarray, seed: int = 7) -> tuple[np.ndarray, int]:
    """Neighbours of each node (``NONE`` where fewer) and the node where searches start."""
    n = len(points)
    rng = np.random.default_rng(seed)
    graph = np.full((n, 2 * DEGREE), NONE, np.int32)
    graph[:, :DEGREE] = rng.integers(0, n, (n, DEGREE))
    start = int((points @ points.mean(0)).argmax())
    for slack in (1.0, SLACK):
        order = rng.permutation(n)
        for at in range(0, n, BATCH):
            nodes = order[at:at + BATCH]
            reached, _ = beam_search(points, graph, start, points[nodes], BUILD_BEAM)
            chosen = robust_prune(points, nodes, np.concatenate([reached, graph[nodes]], 1), DEGREE, slack)
            graph[nodes] = NONE
            graph[nodes, :DEGREE] = chosen
            _link_back(points, graph, nodes, chosen, slack)
    return graph, start


def _link_back(points: np.ndarray, graph: np.ndarray, nodes: np.ndarray, chosen: np.ndarray, slack: float) -> None:
    """Add the nodes to the lists of their neighbours; a list that would overflow is pruned first."""
    source, target = np.repeat(nodes, chosen.shape[1]), chosen.ravel()
    source, target = source[target != NONE], target[target != NONE]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    while len(target):
        heads, first, counts = np.unique(target, return_index=True, return_counts=True)
        turn = np.arange(len(target)) - np.repeat(first, counts)
        now = turn < DEGREE
        full = heads[(graph[heads] != NONE).sum(1) + np.minimum(counts, DEGREE) > graph.shape[1]]
        if len(full):
            kept = robust_prune(points, full, graph[full], DEGREE, slack)
            graph[full] = NONE
            graph[full, :DEGREE] = kept
        lists = np.sort(graph[heads], axis=1)[:, ::-1].copy()
        held = (lists != NONE).sum(1)
        lists[np.repeat(np.arange(len(heads)), counts)[now], (np.repeat(held, counts) + turn)[now]] = source[now]
        graph[heads] = lists
        source, target = source[~now], target[~now]


def _usable(vector: Column) -> Column:
    """Not null, not all zero, and every component a finite number."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _index(rows: pd.DataFrame) -> pd.DataFrame:
    """One row that holds a shard: its vectors, the ids of each, and the graph."""
    rows = rows.assign(first=rows["ids"].map(min)).sort_values("first", kind="stable")
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    lengths = np.linalg.norm(vectors, axis=1) / np.linalg.norm(vectors, axis=1).max()
    points = np.column_stack([_unit(vectors) * lengths[:, None], np.sqrt(np.maximum(0.0, 1 - lengths ** 2))])
    graph, start = build_graph(points)
    return pd.DataFrame({"size": [rows["size"].iloc[0]], "shard": [rows["shard"].iloc[0]], "start": [start],
                         "ids": [np.concatenate([np.sort(ids) for ids in rows["ids"]]).astype(np.int64).tobytes()],
                         "copies": [rows["ids"].map(len).to_numpy(np.int64).tobytes()],
                         "vectors": [vectors.tobytes()], "graph": [graph.tobytes()]})


INDEX_SCHEMA = "size int, shard int, start long, ids binary, copies binary, vectors binary, graph binary"


def _distinct(vectors: DataFrame, k: int) -> DataFrame:
    """Each ``vector`` once with its ``k`` + 1 smallest ``ids``: no more can be among the ``k`` best of a query."""
    same = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    return (vectors.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1)
            .groupBy(F.xxhash64("vector").alias("key"), "vector").agg(F.collect_list("id").alias("ids")))


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS, k: int = NEIGHBOURS) -> DataFrame:
    """One row per shard for (``id`` long, ``vector`` array<double>), fit for searches of up to ``k`` neighbours.

    Vectors of different sizes never share a shard.
    """
    vectors = staged(_distinct(vectors, k).withColumn("size", F.size("vector")), "neighbours")
    sizes = vectors.groupBy("size").agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
    dealt = vectors.join(sizes, "size").select(
        "ids", "vector", "size", F.pmod(F.xxhash64(F.array_min("ids")), "shards").cast("int").alias("shard"))
    total = sizes.agg(F.sum("shards")).first()[0] or 1
    return staged(dealt.repartition(int(total), "size", "shard").groupBy("size", "shard").applyInPandas(
        _index, INDEX_SCHEMA).withColumn("most", F.lit(k)), "neighbours")


def nearest(queries: DataFrame, index: DataFrame, k: int = NEIGHBOURS, beam: int = SEARCH_BEAM) -> DataFrame:
    """The ``k`` best rows of the index for each query (``id``, ``vector``): ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the inner product of the vectors as given, in double precision;
    ties go to the smaller id.  A row with the query's own id is left out.
    """
    sized = queries.withColumn("size", F.size("vector"))
    blocks = sized.groupBy("size").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("blocks"))
    shards = index.groupBy("size").agg(F.collect_list("shard").alias("shards"))
    packed = (sized.join(blocks, "size").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
              .groupBy("size", "block").agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
              .join(shards, "size").select("size", "block", "queries", F.explode("shards").alias("shard")))

    def search(pairs: pd.DataFrame) -> pd.DataFrame:
        pair = pairs.iloc[0]
        if k > pair["most"]:
            raise ValueError(f"the index serves {pair['most']} neighbours at most, not {k}")
        ids, copies = np.frombuffer(pair["ids"], np.int64), np.frombuffer(pair["copies"], np.int64)
        first = np.cumsum(copies) - copies
        vectors = np.frombuffer(pair["vectors"]).reshape(len(copies), -1)
        graph = np.frombuffer(pair["graph"], np.int32).reshape(len(copies), -1)
        wanted = np.array([q["id"] for q in pair["queries"]], np.int64)
        asked = np.stack([np.asarray(q["vector"], np.float64) for q in pair["queries"]])
        out = []
        for at in range(0, len(wanted), BATCH):
            own, exact = wanted[at:at + BATCH], asked[at:at + BATCH]
            near, _ = beam_search(vectors, graph, pair["start"], _unit(exact), min(beam, len(vectors)), _against_product)
            score = np.where(near != NONE, np.einsum("qcd,qd->qc", vectors[near], exact), -np.inf)
            # Each vector has an id, and one at most is the query's own: k + 1 vectors hold the k best ids.
            order = np.lexsort((ids[first[near]], -score), axis=1)[:, :k + 1]
            near, score = np.take_along_axis(near, order, 1).ravel(), np.take_along_axis(score, order, 1).ravel()
            many = np.where(near != NONE, copies[near], 0)
            turn = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            rows = pd.DataFrame({"query_id": np.repeat(np.repeat(own, order.shape[1]), many),
                                 "vec_id": ids[np.repeat(first[near], many) + turn], "score": np.repeat(score, many)})
            rows = rows[rows["query_id"] != rows["vec_id"]].sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            out.append(rows.groupby("query_id").head(k))
        return pd.concat(out)

    found = packed.join(index, ["size", "shard"]).groupBy("size", "shard", "block").applyInPandas(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def vectors_of(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can take part: null, zero and non-finite vectors and null ids cannot."""
    vectors = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return vectors.where(F.col("id").isNotNull() & _usable(F.col("vector")))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = vectors_of(read(spark, base_dir, "embeddings"), "vec_id", "embedding")
    return nearest(vectors.where("id % 20 = 0"), build_index(vectors))
