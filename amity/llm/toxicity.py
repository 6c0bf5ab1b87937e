"""Toxicity scores from compression distance and telling words.

Two zstandard dictionaries are trained, one on windows of texts labelled toxic, the other
on windows of ordinary texts. A text's distance is what the toxic dictionary saves over the
ordinary one when the text's windows are compressed with both. Most of a toxic text is
ordinary prose, so the distance alone separates the classes poorly; the words that mark
toxic texts are counted as well. A logistic model, fitted on labelled texts that neither
the dictionaries nor the words were taken from, turns both into a score.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.columns import as_given, set_aside

WINDOW_BYTES = 512
LEVEL = 6
DICTIONARY_BYTES = 112_640
_TRAINING_BYTES = 8_000_000  # of windows for one dictionary; training takes many times their size in memory
_HEAD, _LONGEST = 4, 16  # bytes of the shortest and longest beginning of a word
_SPACED = bytes.maketrans(b".,;:!?|\"'()[]*#$%&", b" " * 18)


@dataclass(frozen=True)
class ToxicityModel:
    """The two dictionaries, the telling beginnings of words, and the weights of the evidence."""
    ordinary: bytes
    toxic: bytes
    telling: frozenset[bytes]
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)


def _bytes(text: str) -> bytes:
    return text.lower().encode("utf-8", "surrogatepass")


def _windows(data: bytes) -> list[bytes]:
    """Windows overlap by a tenth, so a word cut by one window's edge is whole in the next."""
    return [data[at:at + WINDOW_BYTES] for at in range(0, len(data), WINDOW_BYTES - WINDOW_BYTES // 10)]


@lru_cache(maxsize=2)
def _tools(model: ToxicityModel) -> tuple[zstd.ZstdCompressor, zstd.ZstdCompressor, frozenset[bytes]]:
    """The compressors of both dictionaries, and how telling words begin."""
    bare = zstd.ZstdCompressionParameters.from_level(
        LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False)
    made = []
    for content in (model.ordinary, model.toxic):
        words = zstd.ZstdCompressionDict(content)
        words.precompute_compress(compression_params=bare)
        made.append(zstd.ZstdCompressor(dict_data=words, compression_params=bare))
    return made[0], made[1], frozenset(w[:_HEAD] for w in model.telling)


def evidence(text: str, model: ToxicityModel) -> tuple[float, float]:
    """Bytes that the toxic dictionary saves on a window, on average, and a measure of the telling words."""
    data = _bytes(text)
    plain, toxic, heads = _tools(model)
    windows = _windows(data)
    saved = sum(len(plain.compress(w)) - len(toxic.compress(w)) for w in windows)
    likely = [w for w in data.translate(_SPACED).split() if w[:_HEAD] in heads]
    found = sum(any(w[:n] in model.telling for n in range(_HEAD, _LONGEST + 1)) for w in likely)
    return saved / max(1, len(windows)), math.log1p(found)


def dictionary(texts: list[str]) -> bytes:
    """A zstandard dictionary trained on the texts' windows, or the windows where they are few."""
    windows = [w for t in texts for w in _windows(_bytes(t))]
    windows = windows[::-(-len(windows) * WINDOW_BYTES // _TRAINING_BYTES) or 1]
    whole = b"".join(windows)
    if len(whole) > DICTIONARY_BYTES:
        try:
            return zstd.train_dictionary(DICTIONARY_BYTES, windows, k=64, d=8).as_bytes()
        except zstd.ZstdError:  # the windows have too little in common
            pass
    return whole[:DICTIONARY_BYTES] + b" " * 16


def _beginnings(texts: list[str], asked: set[bytes] | None = None) -> Counter[bytes]:
    """In how many texts each word, and each beginning of a word from 4 bytes, occurs.

    With ``asked``, only those are counted.
    """
    found: Counter[bytes] = Counter()
    for text in texts:
        own = {w[:n] for w in set(_bytes(text).translate(_SPACED).split())
               for n in range(_HEAD, max(_HEAD, min(len(w), _LONGEST)) + 1)}
        found.update(own if asked is None else own & asked)
    return found


def telling_words(toxic: list[str], ordinary: list[str]) -> frozenset[bytes]:
    """Word beginnings that toxic texts hold far more often than ordinary ones, chance aside.

    However rare a beginning is, it counts once a log-likelihood ratio test is sure of it, so
    the words of a language with few toxic texts are found too.
    """
    bad = {word: n for word, n in _beginnings(toxic).items() if n >= 3}
    fine = _beginnings(ordinary, set(bad))
    a, b = len(toxic), len(ordinary)
    telling = set()
    for word, n in bad.items():
        m = fine[word]
        if n / a > 15 * (m + 0.5) / b:
            even = (n + m) / (a + b)
            ratio = 2 * (n * math.log(n / a / even) + (m * math.log(m / b / even) if m else 0))
            if ratio > 15:
                telling.add(word)
    return frozenset(telling)


def _without_copies(texts: list[str]) -> list[str]:
    """The texts but for those that share half of a sample of their word triples with an earlier one.

    The words of a text that was copied often would pass for words of its class.
    """
    owner: dict[int, list[int]] = {}
    kept = []
    for text in texts:
        words = text.lower().split()
        sample = sorted({zlib.crc32(" ".join(words[i:i + 3]).encode("utf-8", "surrogatepass"))
                         for i in range(max(1, len(words) - 2))})[:16]
        shared = Counter(i for h in sample for i in owner.get(h, ()))
        if max(shared.values(), default=0) * 2 < len(sample):
            for h in sample:
                owner.setdefault(h, []).append(len(kept))
            kept.append(text)
    return kept


def _weights(bad: np.ndarray, fine: np.ndarray, ordinary_per_toxic: float) -> tuple[float, ...]:
    """Logistic weights of the evidence and a constant, for so many ordinary texts to a toxic one."""
    x = np.column_stack((np.concatenate((bad, fine)), np.ones(len(bad) + len(fine))))
    y = np.repeat([1.0, 0.0], [len(bad), len(fine)])
    # Each class counts as much as in the corpus; a small penalty keeps the weights finite.
    share = np.repeat([1.0, ordinary_per_toxic * len(bad) / len(fine)], [len(bad), len(fine)])
    penalty = np.diag([0.1, 0.1, 0.01])
    w = np.zeros(3)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (y - p)) - penalty @ w
        step = np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + penalty, slope)
        w += step / max(1.0, float(np.abs(step).max()))
    if w[0] < 0:  # by chance: a text is not less toxic for being close to toxic ones
        return _weights(bad * [0, 1], fine * [0, 1], ordinary_per_toxic)
    return tuple(w.tolist())


def fit(toxic: list[str], ordinary: list[str], ordinary_per_toxic: float = 10.0) -> ToxicityModel | None:
    """A model from labelled texts, or None where a class has no texts.

    The evidence is weighed on odd texts with what even ones teach; then all texts teach.
    """
    bad, fine = _without_copies(toxic), _without_copies(ordinary)
    if not bad or not fine:
        return None

    def learned(bad: list[str], fine: list[str], weights: tuple[float, ...] = (0.0, 0.0, 0.0)) -> ToxicityModel:
        return ToxicityModel(dictionary(fine), dictionary(bad), telling_words(bad, fine), weights)

    half = learned(bad[::2], fine[::2])
    seen = [np.array([evidence(t, half) for t in texts[1::2] or texts]) for texts in (bad, fine)]
    return learned(bad, fine, _weights(*seen, ordinary_per_toxic))


def toxicity(text: str | None, model: ToxicityModel) -> float:
    """The score of one text, from 0 to 1; 0 for null and empty texts."""
    if not text:
        return 0.0
    distance, words = evidence(text, model)
    a, b, c = model.weights
    return 1 / (1 + math.exp(-max(-50.0, min(50.0, a * distance + b * words + c))))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 3000, id_col: str = "doc_id",
          text_col: str = "text", label_col: str = "toxic") -> ToxicityModel | None:
    """Fit on at most ``sample_rows`` labelled texts of each class, picked by a hash of their id.

    ``labels`` has one label per id; rows with a null id or label are ignored, and an id
    with contradicting labels counts as toxic. Only the sample reaches the driver.
    """
    known = (labels.where(F.col(label_col).isin(0, 1)).where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("_label")))
    spread = F.xxhash64("_id", F.lit(11))
    chosen = [known.where(F.col("_label") == c).orderBy(spread, "_id").limit(sample_rows) for c in (0, 1)]
    # The sample is bounded by the parameter, so it may be sent to every task.
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))
    rows = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
            .join(sample, "_id").where(F.col("_text").isNotNull())
            .select("_id", "_label", "_text").orderBy("_id").collect())
    n = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    return fit([r["_text"] for r in rows if r["_label"] == 1], [r["_text"] for r in rows if r["_label"] == 0],
               n.get(0, 0) / max(1, n.get(1, 0)))


def score(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text",
          score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a score from 0 to 1; from 0.5 on a text counts as toxic.

    Null and empty texts score 0. Without a model every score is 0. A column of ``docs`` called like
    ``score_col`` is replaced.
    """
    if model is None:
        return docs.withColumn(score_col, F.lit(0.0))

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([toxicity(t.as_py(), model) for t in texts], pa.float64())

    return docs.withColumn(score_col, scored(F.col(text_col)))


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, text_col: str = "text") -> DataFrame:
    """The documents that score below 0.5, with their columns."""
    own, (text,) = set_aside(docs, text_col)
    return score(own, model, text, "_toxicity").where("_toxicity < 0.5").select(as_given(docs))
