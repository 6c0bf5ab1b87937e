"""Compressing vectors to short codes with exact integer arithmetic.

Vectors are scaled to whole numbers and cut into equal parts. Each part position has a
codebook; a vector's code names the nearest entry for each part. Codebooks are refined by
rounds of assigning parts and averaging them.

The nearest entry is found by matrix products, which are fast only for floating-point
numbers. So whole numbers are broken into limbs, narrow enough that a product of two limb
matrices stays below 2**53, where float64 is exact. The products are put together again as
64-bit integers. Results are therefore the same on any machine and in any partitioning.

Each task sums up its own parts per entry, so what travels is bounded by the size of the
codebooks, and only codebooks reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.columns import as_given, set_aside
from amity.session import saved

_ROWS = 2048  # vectors compared at once


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Limbs of ``bits`` bits, lowest first, as float64; the last one carries the sign."""
    limbs = []
    while values.size and (values.min() < -(1 << bits) or values.max() >= 1 << bits):
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right`` for stacks of int64 matrices whose true products fit 64 bits."""
    width = left.shape[-1]
    bits = (53 - max(1, width).bit_length()) // 2
    total = np.zeros((*left.shape[:-1], right.shape[-1]), np.int64)
    for i, a in enumerate(_limbs(left, bits)):
        for j, b in enumerate(_limbs(right, bits)):
            total += np.matmul(a, b).astype(np.int64) << (bits * (i + j))
    return total


def nearest(parts: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry (the first of equals) and the squared distance.

    ``parts`` is position x vector x component, ``books`` position x entry x component.
    """
    own = (parts * parts).sum(axis=2)
    distance = (books * books).sum(axis=2)[:, None, :] - 2 * exact_products(parts, books.transpose(0, 2, 1))
    index = distance.argmin(axis=2)
    return index, np.take_along_axis(distance, index[:, :, None], axis=2)[:, :, 0] + own


def _stacks(column: pa.Array, parts: int, width: int) -> Iterator[np.ndarray]:
    """Vectors as position x vector x component, ``_ROWS`` at a time; short ones end in zeros."""
    for at in range(0, len(column), _ROWS):
        part = column.slice(at, _ROWS)
        sizes = np.diff(part.offsets.to_numpy())
        full = np.zeros((len(part), parts * width), np.int64)
        full[np.arange(parts * width) < sizes[:, None]] = part.flatten().to_numpy()
        yield full.reshape(len(part), parts, width).transpose(1, 0, 2)


def _refined(whole: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(parts * entries, np.int64), np.zeros((parts * entries, width), np.int64)
        for batch in batches:
            for stack in _stacks(batch.column(0), parts, width):
                slot = (nearest(stack, books)[0] + entries * np.arange(parts)[:, None]).ravel()
                order = np.argsort(slot, kind="stable")
                first = np.flatnonzero(np.diff(slot[order], prepend=-1))
                total[slot[order][first]] += np.add.reduceat(stack.reshape(-1, width)[order], first)
                count += np.bincount(slot, minlength=len(count))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
                                         names=["slot", "n", "total"])

    # Sums of many tasks may pass 64 bits, so they are added as decimals.
    sums = [F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(width)]
    books = books.copy()
    for slot, n, *total in (whole.select("_whole").mapInArrow(run, "slot bigint, n bigint, total array<bigint>")
                            .groupBy("slot").agg(F.sum("n"), *sums).collect()):
        books[slot // entries, slot % entries] = [int(t) // n for t in total]
    return books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 16,
                   entries: int = 64, rounds: int = 2, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code`` and ``error``, and the codebooks (part x entry x component).

    A component x counts as ``floor(scale * x)``. Codebooks start as the parts of the vectors with
    the smallest ids (of equal ids, the smallest vectors); fewer vectors make them smaller, and a
    table without usable vectors has none. ``code`` has two hexadecimal digits per part,
    ``error`` is the squared distance between a vector and what its code stands for.

    Rows whose vector is null or holds a null or non-finite component are left out. Vectors shorter
    than the longest, or than a multiple of ``parts``, count as if they ended in zeros. A
    component too large for exact sums raises an error. Columns called ``code`` or ``error`` are replaced.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    own, (own_id, own_vector) = set_aside(vectors, id_col, vector_col)
    usable = F.forall(own_vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(own_vector, lambda x: F.floor(x.cast("double") * scale))
    kept = own.where(F.col(own_vector).isNotNull() & usable).withColumn("_whole", scaled)
    size, largest = kept.agg(F.max(F.size("_whole")), F.max(F.array_max(F.transform(
        own_vector, lambda x: F.abs(x.cast("double") * scale))))).first()
    width = -(-(size or 0) // parts) or 1
    if (largest or 0) + 1 >= (1 << 30) / max(1, parts * width) ** 0.5:
        raise ValueError("components are too large for exact distances in 64 bits")
    start = [r[0] for r in kept.orderBy(own_id, "_whole").limit(entries).select("_whole").collect()]
    books = np.array([v + [0] * (parts * width - len(v)) for v in start], np.int64).reshape(
        len(start), parts, width).transpose(1, 0, 2)
    for _ in range(rounds if start else 0):
        books = _refined(kept, books)

    @F.arrow_udf("code string, error bigint")
    def code(column: pa.Array) -> pa.Array:
        codes, errors = [], [np.empty(0, np.int64)]
        for stack in _stacks(column, parts, width):
            index, distance = nearest(stack, books)
            codes += [row.tobytes().hex() for row in index.T.astype(np.uint8)]
            errors.append(distance.sum(axis=0))
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(np.concatenate(errors))], names=["code", "error"])

    coded = kept.withColumn("_code", code.asNondeterministic()("_whole"))
    return coded.select(*as_given(vectors, "code", "error"), "_code.code", "_code.error"), books


def with_group_error(coded: DataFrame, group_col: str, error_col: str = "error", total_col: str = "group_error") -> DataFrame:
    """Adds the errors summed over all rows of the same group; nulls form a group of their own.

    Sums are made before rows meet, so a group that holds most rows does not fill one task.
    """
    coded = saved(coded)
    totals = saved(coded.groupBy(F.col(group_col).alias("_group")).agg(F.sum(error_col).alias(total_col)))
    return coded.join(totals, coded[group_col].eqNullSafe(totals["_group"])).drop("_group")
