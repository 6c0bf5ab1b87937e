"""The whole corpus pipeline on small made-up tables, whatever their columns are called."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from amity.llm import mixing, packing, suffix_dedup, toxicity

#: Columns that operators add somewhere; an input may have them all.
TAKEN = ["pass", "position", "sequence_id", "offset", "n_bytes", "n_removed", "n_spans", "kept", "toxicity", "_row", "row", "doc",
         "key", "keys", "spans", "text_", "component_id", "fingerprint", "Length"]


def folder_with(spark, scratch_dir, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs = docs.selectExpr("*", *[f"doc_id as `{name}`" for name in TAKEN])
    labels = docs.selectExpr("doc_id", "cast(doc_id % 5 = 0 as int) as toxic", "1 as quality")
    for name, table in (("documents", docs), ("labels", labels)):
        table.write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    return scratch_dir


@pytest.mark.parametrize("n", [0, 60])
def test_every_stage_keeps_the_columns(spark, scratch_dir, n):
    rng = random.Random(1)
    rows = []
    for i in range(n):
        text = " ".join(rng.choice(["river", "stone", "bridge", "sky", "home", "tonight"]) + str(rng.randrange(50)) for _ in range(40))
        rows.append((i, None if i == 7 else text + (" foulword vileword" * 3 if i % 5 == 0 else ""), "en", f"s{i % 3}", len(text)))
    data = folder_with(spark, scratch_dir, rows)
    docs = spark.read.parquet(os.path.join(data, "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        folder = os.path.join(scratch_dir, name)
        stage(spark, docs, data).write.parquet(folder)
        docs = spark.read.parquet(folder)
        assert docs.columns == columns, name
        # What an input column holds stays with its document.
        assert docs.where("doc_id <> pass or doc_id <> kept or doc_id <> row").count() == 0
    packed = corpus_pipeline.run(spark, data)
    assert (packed.count() > 0) == (n > 0) and {"doc_id", "sequence_id", "offset"} <= set(packed.columns)


def test_results_replace_columns_of_their_name(spark):
    docs = spark.createDataFrame([(1, "some text", "s")], "doc_id bigint, text string, source string").selectExpr(
        "*", *[f"'mine' as {name}" for name in TAKEN])
    for result, added in (
            (mixing.mix_sources(docs, max_passes=1.5), ["pass", "position"]),
            (suffix_dedup.remove_repeats(docs), ["n_bytes", "n_removed", "n_spans", "kept"]),
            (toxicity.score(docs, None), ["toxicity"]),
            (packing.pack_sequences(docs.drop("Length").selectExpr("*", "3 as length")), ["sequence_id", "offset"])):
        row = result.first().asDict()
        assert len(result.columns) == len(set(result.columns)) == len(row)
        assert all(row[name] != "mine" for name in added) and all(row[name] == "mine" for name in TAKEN if name not in [*added, "Length"])
