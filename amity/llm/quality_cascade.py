"""Quality rules as a short-circuit cascade.

Each rule is timed and its rejection rate measured on a sample; the cascade then runs
the rules in the order of rejections per second, so most bad documents are gone after
the cheapest telling test. The order changes only the cost: a document is kept exactly
when no rule rejects it, whatever the order.

Rules read measures of a text (word counts, symbol counts, repeated lines ...). A
measure is computed the first time a rule or the caller asks for it, never twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"


class Measures:
    """Lazily computed counts of one text; a null text counts as empty."""

    def __init__(self, text: str | None) -> None:
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        # bytes.split() cuts at exactly the ASCII white space characters.
        return self.text.encode("utf-8", "surrogatepass").split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, WHITE_SPACE))

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """The lines that hold a word."""
        return [line for line in self.text.split("\n") if line.strip(WHITE_SPACE)]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that the text holds at least twice."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        seen: set[tuple] = set()
        again = {w for w in windows if w in seen or seen.add(w)}
        total, end = 0, 0
        for i, window in enumerate(windows):
            if window in again:
                total += i + 3 - max(i, end)
                end = i + 3
        return total

    @cached_property
    def longest_word(self) -> int:
        return max(map(len, self.words), default=0)


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` returns true for a document that should go."""
    name: str
    rejects: Callable[[Measures], bool]


#: Rejections that mark a text as unusable on their own.
BASE_RULES = (
    Rule("too_few_words", lambda m: m.n_words < 50),
    Rule("repeated_phrases", lambda m: 100 * m.n_repeat_words > 50 * m.n_words),
)
#: Further rules, set wide of ordinary prose.
EXTRA_RULES = (
    Rule("symbol_noise", lambda m: 10 * m.n_symbols > m.n_words + 10),
    Rule("repeated_lines", lambda m: 10 * m.n_dup_lines > 3 * len(m.lines)),
    Rule("odd_word_length", lambda m: not 2 * m.n_words <= m.word_chars <= 15 * m.n_words),
    Rule("unbroken_run", lambda m: m.longest_word > 1000),
)
DEFAULT_RULES = BASE_RULES + EXTRA_RULES


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, sample_rows: int = 500,
                text_col: str = "text") -> list[tuple[Rule, float, float]]:
    """Rules with their seconds and rejection rate, best rejections per second first.

    At most ``sample_rows`` texts, spread over the table by hash, are tried on each rule.
    The sample only ranks the rules; it never decides about a document. Each rule is
    timed on its own measures from scratch. Rules that reject nothing in the sample
    follow, cheapest first. An empty table keeps the given order.
    """
    total = max(1, docs.count())
    share = min(1.0, 4 * sample_rows / total)
    texts = [r[0] for r in docs.select(text_col)
             .where(F.rand(seed=7) < share).limit(sample_rows).toLocalIterator()]
    measured = []
    for rule in rules:
        started = time.perf_counter()
        rejected = sum(map(bool, map(rule.rejects, map(Measures, texts))))
        seconds = (time.perf_counter() - started) / max(1, len(texts))
        measured.append((rule, seconds, rejected / max(1, len(texts))))
    if not texts:
        return measured
    return sorted(measured, key=lambda r: (-r[2] / max(r[1], 1e-9), r[1]))


def run_cascade(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES,
                measures: tuple[str, ...] = (), sample_rows: int = 500, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``(doc_id, <measures>, rejected_by, base_failed, kept)`` per row.

    ``rejected_by`` names the first rule in cascade order that rejects the text, null if
    none does. ``base_failed`` tells whether a rule of ``BASE_RULES`` rejects it. Null and
    empty texts have no words and are rejected as too short. ``measures`` names counts
    (attributes of ``Measures``) to return for every row.
    """
    ordered = tuple(r for r, _, _ in order_rules(docs, rules, sample_rows, text_col))
    base = {r.name for r in BASE_RULES}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[list[int]] = [[] for _ in measures]
            first, failed = [], []
            for text in batch.column(1):
                m = Measures(text.as_py())
                hit = next((r.name for r in ordered if r.rejects(m)), None)
                first.append(hit)
                failed.append(hit in base or hit is not None and any(r.rejects(m) for r in BASE_RULES))
                for column, name in zip(counts, measures):
                    column.append(getattr(m, name))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in counts),
                 pa.array(first, pa.string()), pa.array(failed, pa.bool_()),
                 pa.array([f is None for f in first], pa.bool_())],
                names=["doc_id", *measures, "rejected_by", "base_failed", "kept"])

    schema = ", ".join(["doc_id bigint", *map(" ".join, zip(measures, repeat("bigint"))),
                        "rejected_by string", "base_failed boolean", "kept boolean"])
    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                       F.col(text_col).alias("text")).mapInArrow(run, schema)
