"""Licence notices in texts, by exact phrases and by an exact set-similarity join.

The join finds every window of a text that holds at least a given share of a notice
template's distinct words, however they are ordered. Words are ranked by how many
documents hold them, rarest first. A window that reaches the share must hold one of the
first few words of the template in that ranking (prefix filter), so windows are only
looked at around those rare words. Texts with too few words are skipped (length filter),
and a window whose rarest match stands so late that the rest of the template cannot make
up the share is skipped too (positional filter). None of the filters loses a match.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases whose every occurrence counts, with the label of each.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Public notices; a label may have several.
TEMPLATES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction"),
    ("mit", "Released under the MIT License"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of "
                 "the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-2", "under the terms of the GNU General Public License as published by the Free Software Foundation; "
              "either version 2 of the License, or any later version"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)

#: Everything ASCII but digits and letters parts words; A-Z become a-z.
_TO_WORDS = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80
                  else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of digits, letters and non-ASCII characters; a null text has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


@dataclass(frozen=True)
class Template:
    """A notice prepared for the join."""
    label: str
    words: frozenset[bytes]
    span: int  # words in a window
    needed: int  # distinct template words that a window must hold
    rank: dict[bytes, int]  # of the words one of which every match holds


def prepare(templates: tuple[tuple[str, str], ...], holders: dict[bytes, int], containment: float) -> list[Template]:
    """Templates with their words ordered by ``holders``, the number of documents that hold each."""
    made = []
    for label, notice in templates:
        sequence = words_of(notice)
        ordered = sorted(set(sequence), key=lambda w: (holders.get(w, 0), w))
        needed = math.ceil(containment * len(ordered) - 1e-9)
        prefix = ordered[:len(ordered) - needed + 1]
        made.append(Template(label, frozenset(ordered), len(sequence) + 2, needed,
                             {w: i for i, w in enumerate(prefix)}))
    return made


def best_containment(words: list[bytes], template: Template) -> float:
    """The largest share of the template's words in a window that reaches the threshold, else 0."""
    if len(words) < template.needed:
        return 0.0
    best, done = 0, 0
    for at, word in enumerate(words):
        rank = template.rank.get(word)
        if rank is None:
            continue
        # All windows that hold this place; those that hold an earlier one were seen with it.
        for start in range(max(0, at - template.span + 1, done), at + 1):
            window = template.words.intersection(words[start:start + template.span])
            first = min((template.rank[w] for w in window if w in template.rank), default=rank)
            if len(template.words) - first >= template.needed:
                best = max(best, len(window))
        done = at + 1
    return best / len(template.words) if best >= template.needed else 0.0


def count_holders(docs: DataFrame, vocabulary: frozenset[bytes], text_col: str = "text") -> dict[bytes, int]:
    """In how many texts each word of ``vocabulary`` occurs, over the whole table."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = dict.fromkeys(vocabulary, 0)
        for batch in batches:
            for text in batch.column(0):
                for word in vocabulary.intersection(words_of(text.as_py())):
                    found[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())],
                                         names=["word", "n"])

    counted = docs.select(text_col).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n"))
    return {bytes(word): n for word, n in counted.collect()}  # one row per template word


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  phrases: dict[str, str] = PHRASES, containment: float = 0.85, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)`` per row.

    ``n_base`` counts the places where a phrase stands word for word, and ``first_word``
    and ``last_word`` are the smallest and largest word number of their starts (null
    without any). ``labels`` adds those of matching templates. ``score`` is 1 with a
    phrase, else the best containment that reaches the threshold, else 0. Null and empty
    texts have no words and no labels.
    """
    vocabulary = frozenset(w for _, notice in templates for w in words_of(notice))
    prepared = prepare(templates, count_holders(docs, vocabulary, text_col), containment)
    telling = frozenset(w for t in prepared for w in t.rank)
    exact = [(b" " + p.encode() + b" ", label) for p, label in phrases.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = words_of(text.as_py())
                line = b" " + b" ".join(words) + b" "
                places, base = [], set()
                for phrase, label in exact:
                    at = line.find(phrase)
                    while at >= 0:
                        places.append(line.count(b" ", 0, at))
                        base.add(label)
                        at = line.find(phrase, at + 1)
                shares = {}
                if not telling.isdisjoint(words):
                    for template in prepared:
                        if share := best_containment(words, template):
                            shares[template.label] = max(share, shares.get(template.label, 0.0))
                rows.append((len(words), len(places), min(places, default=None), max(places, default=None),
                             ",".join(sorted(base)), ",".join(sorted(base | shares.keys())),
                             1.0 if base else max(shares.values(), default=0.0)))
            columns = zip(*rows) if rows else [[]] * 7
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        scan, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
              "base_labels string, labels string, score double")
