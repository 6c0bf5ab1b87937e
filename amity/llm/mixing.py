"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent, then normalised: 1
keeps the natural mix, 0 makes all sources equal. The exponent is found by bisection, as
the one whose mix has a wanted entropy, or as the most even mix in which no source is
repeated more than a limit. The budget is the smallest with which every source appears in
full at least once, so mixing repeats small sources and never drops a document.

Budgets are realised as block permutations: each pass over a source puts its blocks of
documents in a new random order, and the last pass stops where the budget ends.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from amity.llm.columns import as_given, set_aside
from amity.llm.storage import portions
from amity.llm.tokens import encoder
from amity.session import checkpoint_root


def weights_at(shares: dict[str | None, float], exponent: float) -> dict[str | None, float]:
    """The normalised shares after raising each to ``exponent``."""
    top = max(shares.values(), default=1.0)
    raised = {s: (share / top) ** exponent for s, share in shares.items()}
    total = sum(raised.values())
    return {s: r / total for s, r in raised.items()}


def entropy(weights: dict[str | None, float]) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def passes_at(shares: dict[str | None, float], exponent: float) -> dict[str | None, float]:
    """How often each source is read when the least repeated one is read exactly once."""
    weights = weights_at(shares, exponent)
    ratio = {s: weights[s] / shares[s] for s in shares}
    least = min(ratio.values(), default=1.0)
    return {s: r / least for s, r in ratio.items()}


def find_exponent(shares: dict[str | None, float], target_entropy: float | None = None,
                  max_passes: float | None = None) -> float:
    """The exponent from 0 to 1 that meets the target; a more even mix has a smaller one.

    With an entropy outside what the sources can reach, the nearest end is returned.
    """
    if (target_entropy is None) == (max_passes is None):
        raise ValueError("give either target_entropy or max_passes")

    def too_even(exponent: float) -> bool:
        if target_entropy is not None:
            return entropy(weights_at(shares, exponent)) > target_entropy
        return max(passes_at(shares, exponent).values(), default=1.0) > max_passes

    low, high = 0.0, 1.0
    if not too_even(low):
        return low
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_even(middle) else (low, middle)
    return high


def count_words(docs: DataFrame, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Add the number of words of each text; 0 for null and empty texts."""
    @F.arrow_udf("bigint")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([len(t.as_py().split()) if t.is_valid else 0 for t in texts], pa.int64())

    return docs.withColumn(count_col, words(F.col(text_col)))


def count_tokens(docs: DataFrame, tokenizer_file: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Add the number of token ids of each text; 0 for null and empty texts."""
    @F.arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        whole = pa.RecordBatch.from_arrays([texts], names=["text"])
        return pa.array([n for part in portions(iter([whole]), text=0)
                         for n in np.diff(encoder(tokenizer_file).encode_batch(part.column(0))[1]).tolist()], pa.int64())

    return docs.withColumn(count_col, tokens(F.col(text_col)))


def mix_sources(docs: DataFrame, target_entropy: float | None = None, max_passes: float | None = None,
                block_docs: int = 20_000, seed: int = 17, source_col: str = "source", id_col: str = "doc_id",
                text_col: str = "text", tokenizer_file: str | None = None) -> DataFrame:
    """``docs`` with ``pass`` (from 0) and ``position``, documents of small sources repeated.

    Read by ascending ``position`` (0 to 1), every stretch follows the weights, and each
    source's blocks come in a new order in each pass. Rows without a source form a source of
    their own. A source without tokens is read once. In the last, partial pass whole documents
    are taken until the budget is spent. Repeated rows are documents of their own. A source
    is a named corpus: one row per source is held by the driver, documents never are.
    Tokens are the ids that ``tokenizer_file`` gives, or words without one. Columns of ``docs`` called
    ``pass`` or ``position`` are replaced.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    own, (source_col, id_col, text_col) = set_aside(docs, source_col, id_col, text_col)
    place = F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed))
    texts = own.select(source_col, id_col, text_col)
    counted = count_tokens(texts, tokenizer_file, text_col, "_n") if tokenizer_file else count_words(texts, text_col, "_n")
    sized = (counted
             .select(F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("_source"),
                     F.col(source_col).isNull().alias("_unnamed"), place.alias("_place"), "_n")
             .checkpoint(eager=True))
    sources = sized.groupBy("_source", "_unnamed").agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("docs")).collect()
    tokens = {(r["_source"], r["_unnamed"]): r["n"] for r in sources}
    total = sum(tokens.values())
    shares = {s: n / total for s, n in tokens.items() if n}
    exponent = find_exponent(shares, target_entropy, max_passes)
    passes = passes_at(shares, exponent)
    # Blocks per pass: a power of two, so that an odd factor permutes them.
    blocks = 1 << max(6, (max((r["docs"] for r in sources), default=0) // block_docs).bit_length())
    plan = spark.createDataFrame(
        [(name, unnamed, float(p), int(p + 1e-9), int((p - int(p + 1e-9)) * tokens[name, unnamed]))
         for (name, unnamed), p in ((s, passes.get(s, 1.0)) for s in tokens)],
        "_source string, _unnamed boolean, _passes double, _full int, _left bigint")

    def block_rank(pass_: Column) -> Column:
        """Where the row's block comes in a pass: an order of its own for each source and pass."""
        mixed = F.xxhash64("_source", "_unnamed", pass_, F.lit(seed))
        block = F.pmod("_place", F.lit(blocks))
        return F.pmod(F.pmod(mixed, F.lit(blocks)).bitwiseOR(F.lit(1)) * block + F.shiftright(mixed, 32), F.lit(blocks))

    source = ["_source", "_unnamed"]
    # The partial pass ends inside one block of each source; only that block's rows are ordered.
    partial = sized.join(F.broadcast(plan), source).where("_left > 0").withColumn("_rank", block_rank(F.col("_full")))
    by_block = partial.groupBy(*source, "_rank").agg(F.sum("_n").alias("_in"), F.first("_left").alias("_left"))
    upto = Window.partitionBy(*source).orderBy("_rank")
    last = (by_block.withColumn("_before", F.sum("_in").over(upto) - F.col("_in"))
            .where("_before < _left and _before + _in >= _left")
            .groupBy(*source).agg(F.min_by(F.struct("_rank", "_before"), "_rank").alias("_last"))
            .select(*source, F.col("_last._rank").alias("_rank"), F.col("_last._before").alias("_before")))
    within = Window.partitionBy(*source, "_rank").orderBy("_place")
    cuts = (partial.join(F.broadcast(last), [*source, "_rank"])
            .withColumn("_sum", F.col("_before") + F.sum("_n").over(within) - F.col("_n"))
            .where("_sum < _left").groupBy(*source, "_rank").agg(F.max("_place").alias("_cut")))
    plan = plan.join(cuts.withColumnRenamed("_rank", "_end"), source, "left").checkpoint(eager=True)

    rank = block_rank(F.col("_full"))
    again = F.coalesce((rank < F.col("_end")) | ((rank == F.col("_end")) & (F.col("_place") <= F.col("_cut"))), F.lit(False))
    spread = F.pmod(F.shiftright("_place", 20), F.lit(1 << 20)) / F.lit(float(1 << 20))
    # One row per source, as above, so sending the plan to every task is safe.
    return (own.withColumns({"_source": F.coalesce(F.col(source_col).cast("string"), F.lit("")),
                              "_unnamed": F.col(source_col).isNull(), "_place": place})
            .join(F.broadcast(plan), source)
            .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("_full") - 1 + again.cast("int"))))
            # Blocks differ a little in size, so the last pass may end just past its share.
            .withColumn("position", F.least(F.lit(1.0), (
                F.col("pass") + (block_rank(F.col("pass")) + spread) / blocks) / F.col("_passes")))
            .select(*as_given(docs, "pass", "position"), "pass", "position"))
