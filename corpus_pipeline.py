"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each near-duplicate group stays, strings that stand
earlier in the corpus are cut, sources are mixed towards even weights, and the result is
packed into sequences of 2048 tokens. Each stage's result is written to shared storage
and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm import mixing, packing, simhash, suffix_dedup, toxicity
from amity.llm.columns import as_given, set_aside
from amity.llm.tokens import tokenizer_path
from amity.session import shared_folder
from amity.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not read like those labelled toxic."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, load_table(spark, data_dir, "labels", "doc_id", "toxic")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The smallest doc_id of every near-duplicate group."""
    return simhash.keep_one_per_group(docs, shingle_words=3, radius=2)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the 100-byte strings that stand earlier in the corpus."""
    return suffix_dedup.without_repeats(docs, length=100)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document, those of small sources up to one and a half times, for a more even mix."""
    own, (source, doc_id, text) = set_aside(docs, "source", "doc_id", "text")
    return mixing.mix_sources(own, max_passes=1.5, source_col=source, id_col=doc_id, text_col=text,
                              tokenizer_file=tokenizer_path("word_bpe_49k.json")).select(as_given(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their sequence and offset."""
    pieces = packing.token_pieces(docs, tokenizer_path("word_bpe_49k.json"))
    return packing.pack_sequences(pieces.select("doc_id", "piece", "start", "length",
                                                F.crc32("ids").alias("ids_crc32")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeated_strings),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        folder = shared_folder(spark, name)
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
