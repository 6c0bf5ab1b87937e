"""Exact top-k search by inner product, with a KD-tree in every shard.

Vectors are dealt over shards of bounded size. A shard splits its vectors at the median
of the widest dimension until a leaf is small, and keeps each leaf's tight bounding box.
The largest inner product a query can reach inside a box follows from the box's corners,
so a query visits leaves best bound first and stops when no bound can beat its kth score.

Every query first searches one shard. The kth score it finds there travels with it to the
other shards, where it closes most leaves before they are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.session import checkpoint_root

LEAF_ROWS = 256
_FOUND = "query bigint, row bigint, vec_id bigint, score bigint"


def leaves_of(vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """Row numbers of each KD-tree leaf: median splits on the widest dimension."""
    todo, leaves = [np.arange(len(vectors))], []
    while todo:
        rows = todo.pop()
        inside = vectors[rows]
        widths = inside.max(axis=0) - inside.min(axis=0)
        if len(rows) <= leaf_rows or not widths.any():
            leaves.append(rows)
            continue
        half = len(rows) // 2
        order = np.argpartition(inside[:, widths.argmax()], half)
        todo += [rows[order[:half]], rows[order[half:]]]
    return leaves


def search_shard(vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray, queries: np.ndarray,
                 own_rows: np.ndarray, floors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Each query's k best vectors here that reach its floor: query number, row, id and score.

    Ties at the kth place go to the smaller id. A query never finds its own row.
    """
    leaves = leaves_of(vectors)
    low = np.array([vectors[leaf].min(axis=0) for leaf in leaves])
    high = np.array([vectors[leaf].max(axis=0) for leaf in leaves])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    kth = floors.astype(np.float64)
    best_score = np.full((len(queries), k), -np.inf)
    best_at = np.full((len(queries), k), -1)
    live = np.arange(len(queries))
    for step in range(len(leaves)):
        leaf_of = visits[live, step]
        still = bounds[live, leaf_of] >= kth[live]  # equal scores may still win by id
        live, leaf_of = live[still], leaf_of[still]
        if not len(live):
            break
        for leaf in np.unique(leaf_of):
            who = live[leaf_of == leaf]
            inside = leaves[leaf]
            scores = queries[who] @ vectors[inside].T
            scores[own_rows[who, None] == rows[inside][None, :]] = -np.inf
            scores = np.hstack([best_score[who], scores])
            at = np.hstack([best_at[who], np.broadcast_to(inside, (len(who), len(inside)))])
            names = np.where(at >= 0, ids[at], np.iinfo(np.int64).max)
            order = np.lexsort((names, -scores), axis=1)[:, :k]
            best_score[who] = np.take_along_axis(scores, order, axis=1)
            best_at[who] = np.take_along_axis(at, order, axis=1)
            kth[who] = np.maximum(kth[who], best_score[who, -1])
    found = np.isfinite(best_score) & (best_score >= floors[:, None])
    which, place = np.nonzero(found)
    at = best_at[which, place]
    return which, rows[at], ids[at], best_score[which, place].astype(np.int64)


def _packed(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, size, data)``: usable vectors as floor(scale * x) in packed doubles."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sizes, rows = [], [], []
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
                values = vector.values
                if values is None or values.null_count:
                    continue
                x = np.asarray(values.to_numpy(zero_copy_only=False), dtype=np.float64)
                if len(x) and np.isfinite(x).all():
                    ids.append(vec_id)
                    sizes.append(len(x))
                    rows.append(np.floor(scale * x).tobytes())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(sizes, pa.int32()), pa.array(rows, pa.binary())],
                names=["vec_id", "size", "data"])

    return vectors.select(F.col(id_col).cast("bigint"), vector_col).where(
        F.col(id_col).isNotNull()).mapInArrow(pack, "vec_id bigint, size int, data binary")


def _search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search every query in the shard and block it is keyed with."""
    def run(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(asked):
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in ("query", "row", "vec_id", "score")})
        matrix = np.frombuffer(b"".join(shard["data"]), dtype=np.float64).reshape(len(shard), -1)
        wanted = np.frombuffer(b"".join(asked["wanted"]), dtype=np.float64).reshape(len(asked), -1)
        which, rows, ids, scores = search_shard(
            matrix, shard["row"].to_numpy(), shard["vec_id"].to_numpy(), wanted,
            asked["query"].to_numpy(), asked["floor"].fillna(-np.inf).to_numpy(), k)
        return pd.DataFrame({"query": asked["query"].to_numpy()[which], "row": rows, "vec_id": ids, "score": scores})

    return vectors.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block")).applyInPandas(run, _FOUND)


def top_k_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64,
                     shard_rows: int = 20_000, block_rows: int = 20_000, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k best other rows for each query row.

    Components become floor(scale * x), so scores are whole numbers. ``is_query`` is a
    condition on ``vec_id``. Vectors that are null or empty, hold a null or non-finite
    component, lack an id, or differ in length from most others take no part. Ties go to
    the smaller id; rows that repeat an id are rows of their own, also as queries.
    """
    checkpoint_root(vectors.sparkSession)
    packed = (_packed(vectors, scale, id_col, vector_col).withColumn("row", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = packed.groupBy("size").count().orderBy(F.desc("count"), "size").first()
    packed = packed.where(F.col("size") == (sizes["size"] if sizes else 0))
    asked = packed.where(is_query)
    n_shards = max(1, -(-(sizes["count"] if sizes else 0) // shard_rows))
    n_blocks = max(1, -(-asked.count() // block_rows))
    spread = F.xxhash64("row")
    # Both sides of a task are bounded: a shard of vectors and a block of queries.
    stored = packed.select("row", "vec_id", "data", F.pmod(spread, F.lit(n_shards)).alias("shard"),
                           F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"))
    asked = asked.select(F.col("row").alias("query"), F.col("data").alias("wanted"), F.pmod(spread, F.lit(n_shards)).alias("home"),
                         F.pmod(F.shiftright(spread, 32), F.lit(n_blocks)).cast("int").alias("block"))
    first = _search(stored, asked.withColumn("shard", F.col("home")).withColumn(
        "floor", F.lit(None).cast("double")), k).checkpoint(eager=True)
    found = first
    if n_shards > 1:
        kth = first.groupBy("query").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).cast("double").alias("floor"))
        others = (asked.join(kth, "query", "left")
                  .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_shards - 1).cast("bigint"))))
                  .where("shard <> home"))
        found = first.unionByName(_search(stored, others, k))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = packed.where(is_query).select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"))
    return best.join(names, "query").select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
