"""Packing documents into sequences of bounded length, with a certificate per partition.

Items are spread over partitions and packed there by best-fit decreasing. Dual-feasible
functions give a lower bound on the number of sequences any packing of a partition's
items needs; a partition that meets its bound is certified. Partitions with a gap exchange
the documents of all their unfilled sequences, certified ones only those of their emptiest:
these are dealt anew over fewer partitions and packed again, as long as that saves any.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.columns import as_given, set_aside
from amity.llm.storage import portions
from amity.llm.tokens import encoder
from amity.session import checkpoint_root

CAPACITY = 2048
END_ID = 0


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: each text's ids and an end id, cut at ``capacity``.

    Null and empty texts are one piece with the end id alone. ``ids`` are little-endian
    unsigned 32-bit integers. Repeated rows give repeated pieces.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(tokenizer_file)
        for batch in portions(batches, text=1):
            ids, bounds = code.encode_batch(batch.column(1))
            rows = []
            for doc_id, a, b in zip(batch.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                data = ids[a:b].tobytes() + END_ID.to_bytes(4, "little")
                rows += [(doc_id, i, i * capacity, len(part) // 4, part) for i, part in enumerate(
                    data[at:at + 4 * capacity] for at in range(0, len(data), 4 * capacity))]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing of ``lengths`` needs at least.

    The maximum over two families of dual-feasible functions: one rounds sizes to
    multiples of capacity / k, the other counts items above capacity - e as whole and
    drops those below e.
    """
    sizes, counts = np.unique(np.asarray(lengths, dtype=np.int64), return_counts=True)
    if not len(sizes):
        return 0
    best = -(-int((sizes * counts).sum()) // capacity)
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        # In units of 1 / (k * capacity), so that everything stays an integer.
        value = np.where(scaled % capacity == 0, k * sizes, scaled // capacity * capacity)
        best = max(best, -(-int((value * counts).sum()) // (k * capacity)))
    running = np.concatenate(([0], np.cumsum(sizes * counts)))
    above = np.concatenate(([0], np.cumsum(counts)))
    for e in sizes[sizes <= capacity // 2]:
        low, high = np.searchsorted(sizes, e), np.searchsorted(sizes, capacity - e, side="right")
        best = max(best, int(above[-1] - above[high]) + -(-int(running[high] - running[low]) // capacity))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Each item's sequence (from 0) and offset in it, and the number of sequences."""
    order = np.argsort(-lengths, kind="stable")
    where = np.zeros(len(lengths), dtype=np.int64)
    offset = np.zeros(len(lengths), dtype=np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of rooms: some open sequence has room r
    for i, size in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            bin_ = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, bin_, used = capacity, used, used + 1
        where[i], offset[i] = bin_, capacity - room
        if room > size:
            by_room[room - size].append(bin_)
            rooms |= 1 << (room - size)
    return where, offset, used


_PACKED = "row bigint, length bigint, part bigint, slot bigint, offset bigint, open boolean"


def _pack_parts(items: DataFrame, capacity: int) -> DataFrame:
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        slot, offset, used = best_fit_decreasing(lengths, capacity)
        room = capacity - np.bincount(slot, weights=lengths, minlength=used).astype(np.int64)
        # A certified part still offers its emptiest sequence: others may have room for it.
        certified = used == lower_bound(lengths, capacity)
        offered = (room > 0) & ((not certified) | (np.arange(used) == room.argmax()))
        return group.assign(slot=slot, offset=offset, open=offered[slot])

    return items.groupBy("part").applyInPandas(
        lambda g: pack(g[["row", "length", "part"]]), _PACKED)


def _sequences(packed: DataFrame) -> int:
    return packed.select("part", "slot").distinct().count()


def pack_sequences(items: DataFrame, capacity: int = CAPACITY, part_items: int = 100_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``items``, which have a ``length`` from 1 to ``capacity``.

    Offsets leave no gaps. Other columns stay, but those called like the new ones are replaced; repeated rows are items of their own. About
    ``part_items`` items are packed together, whatever their keys, so a task stays small.
    """
    checkpoint_root(items.sparkSession)
    own, (length,) = set_aside(items, "length")
    own = own.withColumn("row", F.monotonically_increasing_id()).checkpoint(eager=True)
    todo = own.select("row", F.col(length).cast("bigint").alias("length"))
    closed: list[DataFrame] = []
    standing, layer = None, 0
    while True:
        parts = max(1, -(-todo.count() // part_items))
        # Each layer deals by another hash, so the documents of a part meet others.
        dealt = todo.withColumn("part", F.pmod(F.xxhash64("row", F.lit(layer)), F.lit(parts)))
        packed = _pack_parts(dealt, capacity).withColumn("layer", F.lit(layer)).checkpoint(eager=True)
        if standing is not None and _sequences(packed) >= _sequences(standing):
            closed.append(standing)  # the exchange saved nothing
            break
        if packed.where("open").select("part").distinct().count() < 2:
            closed.append(packed)
            break
        closed.append(packed.where("not open"))
        standing = packed.where("open")
        todo, layer = standing.select("row", "length"), layer + 1
    number = (F.col("layer").cast("bigint") * (1 << 24) + F.col("part")) * (1 << 32) + F.col("slot")
    placed = reduce(DataFrame.unionByName, closed).select(
        "row", number.alias("sequence_id"), "offset")
    return own.join(placed, "row").select(*as_given(items, "sequence_id", "offset"), "sequence_id", "offset")
