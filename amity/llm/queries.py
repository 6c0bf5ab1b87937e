"""Ready-made jobs over a data folder: each applies one operator to a whole table.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds ``documents``,
``pages``, ``embeddings`` and ``labels`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm import (license_scan, mixing, packing, quality_cascade, simhash, suffix_dedup, token_records, topk_search,
                       toxicity, vector_codes, warc, word_graph)
from amity.llm.tokens import tokenizer_path
from amity.sources.tables import load_table


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash in hexadecimal and the smallest doc_id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(load_table(spark, data_dir, "documents", "doc_id", "text"),
                                           shingle_words=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces placed in as few sequences of 2048 tokens as can be."""
    pieces = packing.token_pieces(load_table(spark, data_dir, "documents", "doc_id", "text"),
                                  tokenizer_path("word_bpe_49k.json"))
    return packing.pack_sequences(pieces.select("doc_id", "piece", "start", "length",
                                                F.crc32("ids").alias("ids_crc32")))


def token_record_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's token ids lie in the written record files, with their checksum."""
    manifest = token_records.write_token_records(
        load_table(spark, data_dir, "documents", "doc_id", "text"), tokenizer_path("byte_bpe_50k.json"))
    return token_records.read_token_records(manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether the rule cascade keeps it."""
    return quality_cascade.run_cascade(
        load_table(spark, data_dir, "documents", "doc_id", "text"),
        measures=("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's toxicity score, learned from the labels of four fifths of the ids.

    ``held_out`` marks the documents of the other fifth, whose labels were not used.
    """
    docs = load_table(spark, data_dir, "documents", "doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = load_table(spark, data_dir, "labels", "doc_id", "toxic").where(~held_out)
    scored = toxicity.score(docs, toxicity.train(docs, labels), score_col="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices found in every document."""
    return license_scan.scan_licenses(load_table(spark, data_dir, "documents", "doc_id", "text"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives, looked up by URL through the index and read back."""
    pages = load_table(spark, data_dir, "pages", "page_id", "url", "html")
    index = warc.write_index(warc.write_archives(pages))
    return warc.read_captures(index, pages.select("url")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector id."""
    return topk_search.top_k_neighbours(load_table(spark, data_dir, "embeddings", "vec_id", "embedding"),
                                        F.col("vec_id") % 20 == 0, k=20, scale=64)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most even mix of sources in which no source is read more than twice.

    One row per reading of a document, with its place in the mix.
    """
    docs = load_table(spark, data_dir, "documents", "doc_id", "source", "text")
    return mixing.mix_sources(docs, max_passes=2.0, tokenizer_file=tokenizer_path("word_bpe_49k.json")).select(
        "doc_id", "source", "pass", "position")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that stand earlier."""
    cut = suffix_dedup.remove_repeats(load_table(spark, data_dir, "documents", "doc_id", "text"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the sequences of 20 words that stand earlier."""
    cut = word_graph.remove_repeated_words(load_table(spark, data_dir, "documents", "doc_id", "text"), length=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def vector_codes_with_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's code of 16 bytes, its error, and the error of all vectors with its label."""
    coded, books = vector_codes.encode_vectors(load_table(spark, data_dir, "embeddings", "vec_id", "embedding", "label"))
    return vector_codes.with_group_error(coded.select("vec_id", "label", "code", "error"), "label", total_col="label_error").select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))
