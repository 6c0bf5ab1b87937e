"""Near-duplicate documents by SimHash, found with covering locality-sensitive hashing.

A document's fingerprint has a bit set where more than half of its word shingles have
it set in their 64-bit hash. Two documents link when their fingerprints differ in at
most ``radius`` bits; groups are the connected components of those links.

``covering_masks`` splits the 64 bits so that every pair within the radius agrees on
all bits of at least one mask: give each bit a non-zero label of ``radius + 1`` bits
and let mask ``v`` keep the bits whose label has odd overlap with ``v``. The labels of
``radius`` differing bits span at most ``radius`` dimensions, so some ``v`` is
orthogonal to them all and its mask keeps none of them. Nothing is missed by chance.

Only distinct fingerprints are compared. A table bucket of two is settled from its
minimum and maximum. The members of larger buckets are matched through the values that
differ from them in half the radius: two fingerprints within the radius share such a
value, and only a bounded number of fingerprints can surround one value. No bucket,
however crowded, is gathered or paired off.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.columns import as_given, set_aside
from amity.operators.components import component_roots
from amity.session import checkpoint_root

BITS = 64


def signed(value: int) -> int:
    """An unsigned 64-bit value as the signed BIGINT with the same bits."""
    return value - (1 << 64) if value >> 63 else value


def covering_masks(radius: int) -> list[int]:
    """``2**(radius+1) - 1`` bit masks; any ``radius`` bits are all left out of one of them."""
    labels = [i % ((1 << (radius + 1)) - 1) + 1 for i in range(BITS)]
    return [sum(1 << i for i, label in enumerate(labels) if (label & v).bit_count() % 2)
            for v in range(1, 1 << (radius + 1))]


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of one text; 0 for a text without words.

    A-Z are lower-cased, words are split at ASCII white space, and repeated shingles
    count as often as they occur. A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    n = len(words) - shingle_words + 1
    hashes = np.fromiter((digest(s, 42) for s in shingles), dtype="<u8", count=n)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, n, 8192):
        part = hashes[start:start + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    bits = np.packbits(2 * ones > n, bitorder="little")
    return int(bits.view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, text_hash, fingerprint)`` for every row; both hashes as BIGINT."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)],
                              dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(prints)],
                names=["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                       F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, text_hash bigint, fingerprint bigint")


def links_within(distinct_prints: DataFrame, radius: int) -> DataFrame:
    """``(a, b)`` links that join exactly the fingerprints within ``radius`` bits of each other.

    Every two fingerprints within the radius are connected, directly or through links
    that are themselves within it. ``radius`` must be even: the shared value lies half-way.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    tables = F.explode(F.array(*[F.struct(F.lit(t).alias("t"),
                                          F.col("fingerprint").bitwiseAND(F.lit(signed(m))).alias("key"))
                                 for t, m in enumerate(covering_masks(radius))])).alias("cell")
    cells = distinct_prints.select("fingerprint", tables).select("fingerprint", "cell.t", "cell.key")
    buckets = (cells.groupBy("t", "key")
               .agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"),
                    F.count(F.lit(1)).alias("n")).where("n > 1"))
    buckets = buckets.checkpoint(eager=True)
    pairs = buckets.where("n = 2").where(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius).select("a", "b")
    crowded = (cells.join(buckets.where("n > 2").select("t", "key"), ["t", "key"], "left_semi")
               .select("fingerprint").distinct())
    flips = [sum(1 << i for i in bits) for n in range(radius // 2 + 1)
             for bits in combinations(range(BITS), n)]
    near = crowded.select("fingerprint", F.explode(F.array(*[
        F.col("fingerprint").bitwiseXOR(F.lit(signed(f))) for f in flips])).alias("between"))
    # At most len(flips) fingerprints surround one value, so these sets are bounded.
    around = near.groupBy("between").agg(F.collect_set("fingerprint").alias("all")).where("size(all) > 1")
    stars = around.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a <> b")
    return pairs.unionByName(stars).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text_hash, fingerprint, component_id)``, one row per input row.

    ``component_id`` is the smallest doc_id among the documents that links reach, the
    document itself included. Null and empty texts have fingerprint 0 and link like any
    other. Rows with a null doc_id belong to a group but never name it; a group of only
    such rows has a null ``component_id``. Repeated rows stay repeated.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words, id_col, text_col).checkpoint(eager=True)
    distinct_prints = prints.select("fingerprint").distinct()
    roots = component_roots(links_within(distinct_prints, radius), "a", "b")
    named = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
             .join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .withColumn("root", F.coalesce("root", "fingerprint"))).checkpoint(eager=True)
    smallest = named.groupBy("root").agg(F.min("least").alias("component_id"))
    groups = named.join(smallest, "root").select("fingerprint", "component_id").checkpoint(eager=True)
    return prints.join(groups, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The document with the smallest doc_id of every near-duplicate group, all columns kept.

    Rows with a null doc_id stay only where no member of their group has an id, and then
    one of them. Of exact repeats of a kept row one stays.
    """
    groups = near_duplicate_groups(docs, shingle_words, radius)
    group = F.coalesce("component_id", "fingerprint")
    chosen = (groups.groupBy(F.col("component_id").isNull().alias("unnamed"), group.alias("group"))
              .agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash"))
                   .alias("row"))
              .select(F.coalesce("row.doc_id", F.lit(0)).alias("_row_id"),
                      F.col("row.last").alias("_row_unnamed"), F.col("row.text_hash").alias("_row_hash")))
    row = ["_row_id", "_row_unnamed", "_row_hash"]
    own, (doc_id, text) = set_aside(docs, "doc_id", "text")
    keyed = own.withColumns({"_row_id": F.coalesce(F.col(doc_id).cast("bigint"), F.lit(0)),
                             "_row_unnamed": F.col(doc_id).isNull(), "_row_hash": F.xxhash64(text)})
    return (keyed.join(chosen.checkpoint(eager=True), row, "left_semi")
            .dropDuplicates(row).select(as_given(docs)))
