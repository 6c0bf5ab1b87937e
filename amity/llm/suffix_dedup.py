"""Removing text that already stands earlier in the corpus, with distributed suffix sorting.

A byte goes when it lies in a string of ``length`` bytes that also starts earlier: in a
document that sorts before, or further up in the same one. Finding those strings means
sorting suffixes by their first ``length`` bytes and comparing neighbours.

Suffixes are spread so that equal prefixes meet: each window of ``length`` bytes is filed
under the smallest hash of the short strings inside it. Windows that follow each other
mostly share that hash, so a stretch of text travels once for all of them. A hash that
occurs only once in the corpus rules its windows out before any text moves.

Where many documents share a passage, its hashes are crowded. Windows filed under those are
dealt out one by one, by a hash of all their bytes, and only the earliest of equal windows
leaves each task.

In each partition the suffixes are sorted with a difference cover: triples at the
positions not divisible by three are sorted and named, the string of names is sorted the
same way, and the remaining suffixes are merged in through the ranks of their successors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from amity.llm.columns import as_given, set_aside
from amity.llm.repeats import repeated_keys
from amity.llm.storage import portions
from amity.session import saved

LENGTH = 100
_GRAM = 24  # bytes of the short strings that are hashed
_SLICE = 1 << 18
_SORT_BYTES = 1 << 18
_NO_ID = -(1 << 63)
CROWDED = 4096  # places of a key from which its windows are dealt out one by one
_WINDOWS = 1 << 20


def _named(*columns: np.ndarray) -> np.ndarray:
    """Order-keeping names from 0 for tuples of non-negative numbers."""
    name = columns[0]
    for column in columns[1:]:
        if int(name.max(initial=0)) * (int(column.max(initial=0)) + 1) >= 1 << 62:
            name = np.unique(name, return_inverse=True)[1]
        name = name * (int(column.max(initial=0)) + 1) + column
    return np.unique(name, return_inverse=True)[1]


def _below(names: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """How many of ``names`` are smaller than each asked name; both are small and not negative."""
    counts = np.bincount(names, minlength=int(asked.max(initial=0)) + 1)
    return (np.cumsum(counts) - counts)[asked]


def prefix_ranks(symbols: np.ndarray, depth: int) -> np.ndarray:
    """A rank per position that orders suffixes by at least their first ``depth`` symbols.

    Symbols are positive. Suffixes that agree on more than ``depth`` symbols may tie.
    """
    n = len(symbols)
    if depth <= 1:
        return np.unique(symbols, return_inverse=True)[1]
    if n < 3:
        return np.array([0, 1][:n] if n < 2 or symbols[0] < symbols[1] else [1, 0], dtype=np.int64)
    s = np.concatenate((symbols.astype(np.int64), np.zeros(3, dtype=np.int64)))
    # Sort the triples of the sample; recurse on their names until those tell enough.
    ones, twos = np.arange(1, n, 3), np.arange(2, n, 3)
    sample = np.concatenate((ones, twos))
    names = _named(s[sample], s[sample + 1], s[sample + 2]) + 1
    if depth > 3 and int(names.max()) < len(names):
        joined = np.concatenate((names[:len(ones)], [0], names[len(ones):])) + 1
        names = np.delete(prefix_ranks(joined, -(-depth // 3)), len(ones)) + 1
    rank = np.zeros(n + 3, dtype=np.int64)
    rank[sample] = names
    # Merge the rest: any two suffixes have successors in the sample at the same distance,
    # one position on or two.
    rest = np.arange(0, n, 3)
    near = _named(s[:n], rank[1:n + 1])
    far = _named(s[:n], s[1:n + 1], rank[2:n + 2])
    result = np.zeros(n, dtype=np.int64)
    result[rest] = (_below(near[rest], near[rest]) + _below(near[ones], near[rest]) + _below(far[twos], far[rest]))
    result[ones] = _below(names, rank[ones]) + _below(near[rest], near[ones])
    result[twos] = _below(names, rank[twos]) + _below(far[rest], far[twos])
    return result


def equal_prefixes(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A class number for each start; equal numbers mean equal ``length`` bytes from there on."""
    order = np.argsort(prefix_ranks(text.astype(np.int64) + 1, length)[starts], kind="stable")
    at = starts[order]
    same = np.ones(max(0, len(at) - 1), dtype=bool)
    # Compare neighbours eight bytes at a time; the last step overlaps the one before.
    words = np.ndarray((len(text) - 7,), dtype="<u8", buffer=text, strides=(1,))
    live = np.arange(len(same))
    for step in [*range(0, length - 8, 8), length - 8]:
        equal = words[at[live] + step] == words[at[live + 1] + step]
        same[live[~equal]] = False
        live = live[equal]
    classes = np.empty(len(starts), dtype=np.int64)
    classes[order] = np.concatenate(([0], np.cumsum(~same))) if len(at) else []
    return classes


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def _window_keys(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every short string, and for each window the smallest one inside it."""
    words = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    n = len(data) - _GRAM + 1
    mixed = words[:n] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += words[8:n + 8]
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    mixed += words[16:n + 16]
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed, _sliding(mixed, length - _GRAM + 1, np.minimum)


def _slices(text: bytes, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Stretches of a text that together hold every window once, with where they start."""
    data = np.frombuffer(text, dtype=np.uint8)
    for at in range(0, len(data) - length + 1, _SLICE):
        yield at, data[at:at + _SLICE + length - 1]


def text_keys(text: bytes, length: int) -> np.ndarray:
    """The window keys of a text, one for each place in it that gives windows their key."""
    width, found = length - _GRAM + 1, [np.empty(0, dtype=np.uint64)]
    for _, data in _slices(text, length):
        hashes, keys = _window_keys(data, length)
        edge = np.zeros(width - 1, dtype=np.uint64)
        widest = _sliding(np.concatenate((edge, keys, edge)), width, np.maximum)
        found.append(hashes[hashes == widest])
    return np.concatenate(found)


def _digests(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of 64 bits of the ``length`` bytes from each position on."""
    words = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    one, two = np.full(len(at), 0x243F6A8885A308D3, np.uint64), np.full(len(at), 0x13198A2E03707344, np.uint64)
    for step in [*range(0, length - 8, 8), length - 8]:
        word = words[at + step]
        one = (one ^ word) * np.uint64(0x9E3779B97F4A7C15)
        one ^= one >> np.uint64(32)
        two = (two + word) * np.uint64(0xBF58476D1CE4E5B9)
        two ^= two >> np.uint64(29)
    return one.view(np.int64), two.view(np.int64)


def earliest(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest of equal windows, and those that start later.

    Rows are two hashes, two numbers that order the document, and the start.
    """
    windows = windows[np.lexsort(windows.T[::-1])]
    leads = np.concatenate(([True], (windows[1:, :2] != windows[:-1, :2]).any(axis=1)))[:len(windows)]
    first = windows[leads]
    later = (windows != first[np.cumsum(leads) - 1]).any(axis=1)
    return first, windows[later]


def _joined(windows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, row, first byte and end of the runs that windows of the same text form."""
    doc, row, start = windows[np.lexsort((windows[:, 4], windows[:, 3], windows[:, 2])), 2:].T
    cut = np.flatnonzero((doc[1:] != doc[:-1]) | (row[1:] != row[:-1]) | (start[1:] > start[:-1] + 1))
    a, b = np.concatenate(([0], cut + 1))[:len(row)], np.concatenate((cut, [len(row) - 1]))[:len(row)]
    return doc[a], row[a], start[a], start[b] + length


_MOVED = "key bigint, doc_id bigint, row bigint, start bigint, stretch binary, second bigint, end bigint"


def _moved(n: int, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
    """``n`` rows of the columns in ``_MOVED``; those not given are null."""
    types = {name: pa.binary() if kind == "binary" else pa.int64() for name, kind in map(str.split, _MOVED.split(", "))}
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[name], t) if name in columns else pa.nulls(n, t) for name, t in types.items()], names=list(types))


def _stretches(rows: DataFrame, length: int) -> DataFrame:
    """The windows of each repeated key, run by run, as ``(key, doc_id, row, start, stretch)``.

    Windows of crowded keys have no stretch: ``key`` and ``second`` are their hashes. Those
    that an earlier one in the same batch repeats are settled: rows with an ``end``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, text=2):
            out: list[tuple] = []
            single = [np.empty((0, 5), dtype=np.int64)]
            for doc_id, row, text, keys, crowded in zip(*(batch.column(i) for i in range(5))):
                known, data = np.sort(keys.values.to_numpy()), text.as_buffer().to_pybytes()
                many = crowded.values.to_numpy()
                for at, part in _slices(data, length):
                    windows = _window_keys(part, length)[1].view(np.int64)
                    first = np.flatnonzero(np.concatenate(([True], windows[1:] != windows[:-1])))
                    last = np.concatenate((first[1:], [len(windows)]))
                    key = windows[first]
                    place = np.minimum(np.searchsorted(known, key), len(known) - 1)
                    wanted = known[place] == key
                    if len(many):
                        alone = np.isin(key, many)
                        wanted &= ~alone
                        begin = np.flatnonzero(np.repeat(alone, last - first))
                        own = np.full(len(begin), doc_id.as_py(), dtype=np.int64)
                        single.append(np.column_stack((*_digests(part, begin, length), own,
                                                       np.full(len(begin), row.as_py(), dtype=np.int64), at + begin)))
                    for i in np.flatnonzero(wanted).tolist():
                        a, b = at + int(first[i]), at + int(last[i])
                        out.append((int(key[i]), doc_id.as_py(), row.as_py(), a, data[a:b + length - 1]))
            if out:
                yield _moved(len(out), **dict(zip(("key", "doc_id", "row", "start", "stretch"), zip(*out))))
            ahead, later = earliest(np.concatenate(single))
            if len(ahead):
                yield _moved(len(ahead), **dict(zip(("key", "second", "doc_id", "row", "start"), ahead.T.copy())))
            if len(later):
                doc, row, start, end = _joined(later, length)
                yield _moved(len(row), key=row, doc_id=doc, row=row, start=start, end=end)

    return rows.mapInArrow(run, _MOVED)


def later_windows(places: list[tuple[int, int, int]], stretches: list[bytes],
                  length: int) -> Iterator[tuple[int, int, int]]:
    """Runs of windows whose text also starts earlier: stretch number, first and last offset + 1.

    ``places`` gives each stretch's document (two numbers that order it) and start. Of
    stretches with the same text only the earliest is sorted; the others repeat it whole.
    """
    first: dict[bytes, int] = {}
    for i, stretch in enumerate(stretches):
        j = first.setdefault(stretch, i)
        if places[i] < places[j]:
            first[stretch] = i
    for i, stretch in enumerate(stretches):
        if places[first[stretch]] < places[i]:
            yield i, 0, len(stretch) - length + 1
    kept = np.array(list(first.values()), dtype=np.int64)
    sizes = np.fromiter(map(len, first), dtype=np.int64, count=len(first))
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(kept)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = np.repeat(np.cumsum(sizes) - sizes, counts) + offset
    classes = equal_prefixes(np.frombuffer(b"".join(first), dtype=np.uint8), starts, length)
    where = np.array([places[i] for i in kept.tolist()], dtype=np.int64)
    begin = where[owner, 2] + offset
    order = np.lexsort((begin, where[owner, 1], where[owner, 0], classes))
    leader = np.concatenate(([True], classes[order][1:] != classes[order][:-1]))
    head = order[np.flatnonzero(leader)[np.cumsum(leader) - 1]]
    later = np.zeros(len(owner), dtype=bool)
    same = (begin[order] == begin[head]) & (where[owner[order], :2] == where[owner[head], :2]).all(axis=1)
    later[order] = ~same
    edge = np.flatnonzero(np.diff(np.concatenate(([False], later, [False])).astype(np.int8)))
    split = np.flatnonzero(offset == 0)
    for a, b in zip(edge[::2].tolist(), edge[1::2].tolist()):
        # A run of later windows may go on from one stretch into the next.
        cuts = [a, *split[np.searchsorted(split, a, "right"):np.searchsorted(split, b)].tolist(), b]
        for x, y in zip(cuts, cuts[1:]):
            yield int(kept[owner[x]]), int(offset[x]), int(offset[y - 1]) + 1


def _sorted_together(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[tuple], list[bytes]]]:
    """Places and stretches of whole keys, about ``_SORT_BYTES`` of text at a time.

    Equal prefixes have equal keys, so no match is lost between two such portions.
    """
    places: list[tuple] = []
    stretches: list[bytes] = []
    size, last = 0, None
    for batch in batches:
        columns = (batch.column(i).to_pylist() for i in (1, 2, 3))
        for key, place, stretch in zip(batch.column(0).to_pylist(), zip(*columns), batch.column(4).to_pylist()):
            if size >= _SORT_BYTES and key != last:
                yield places, stretches
                places, stretches, size = [], [], 0
            places.append(place)
            stretches.append(stretch)
            size, last = size + len(stretch), key
    if stretches:
        yield places, stretches


def _found(*columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc", "row", "first", "end"])


def _spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The byte ranges that stand earlier, from rows of ``_stretches`` sorted by key."""
    ready: list[pa.RecordBatch] = []
    held = np.empty((0, 5), dtype=np.int64)

    def settle(windows: np.ndarray) -> None:
        later = earliest(windows)[1]
        if len(later):
            ready.append(_found(*_joined(later, length)))

    def with_text() -> Iterator[pa.RecordBatch]:
        nonlocal held
        for batch in batches:
            settled, single = batch.column(6).is_valid(), batch.column(5).is_valid()
            done = batch.filter(settled)
            if len(done):
                ready.append(_found(*(done.column(i).to_numpy() for i in (1, 2, 3, 6))))
            part = batch.filter(single)
            if len(part):
                held = np.concatenate((held, np.column_stack([part.column(i).to_numpy() for i in (0, 5, 1, 2, 3)])))
            if len(held) >= _WINDOWS:  # the last key may go on in the next batch
                whole = int(np.searchsorted(held[:, 0], held[-1, 0]))
                settle(held[:whole])
                held = held[whole:]
            yield batch.filter(batch.column(4).is_valid())

    for places, stretches in _sorted_together(with_text()):
        found = [(*places[i], a, b) for i, a, b in later_windows(places, stretches, length)]
        if found:
            doc, row, start, a, b = (np.array(c, dtype=np.int64) for c in zip(*found))
            yield _found(doc, row, start + a, start + b + length - 1)
        yield from ready
        ready.clear()
    settle(held)
    yield from ready


def filed_windows(keyed: DataFrame, length: int, text_col: str, crowded: int = CROWDED) -> DataFrame:
    """All windows that may stand elsewhere too, under keys that equal windows share."""
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    # Few keys repeat. They are saved, so the planner can split the rows of a very frequent one.
    places = saved(repeated_keys(keyed.select("doc", "row", text), lambda text: text_keys(text, length)))
    many = saved(places.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > crowded))
    keys = (places.join(many, "key", "left").groupBy("doc", "row")
            .agg(F.collect_set("key").alias("keys"), F.collect_set(F.when(F.col("_n").isNotNull(), F.col("key"))).alias("crowded")))
    # With a hash of the other columns, this join deals the same columns as the one that cuts the
    # texts, and Spark moves them once.
    rest = [f.name for f in keyed.schema if isinstance(f.dataType, AtomicType) and f.name not in ("doc", "row", text_col)]
    return _stretches(keyed.join(keys, ["doc", "row"]).select(
        "doc", "row", text.cast("binary"), "keys", "crowded", F.xxhash64(F.lit(0), *rest)), length)


def repeated_spans(keyed: DataFrame, length: int, text_col: str, crowded: int = CROWDED) -> DataFrame:
    """``(doc, row, spans)``: the byte ranges to remove from each text that has any.

    ``keyed`` has ``doc`` and ``row``, which order and name the texts.
    """
    ranges = filed_windows(keyed, length, text_col, crowded).repartition("key").sortWithinPartitions(
        "key").mapInArrow(lambda batches: _spans(batches, length), "doc bigint, row bigint, first bigint, end bigint")
    return ranges.groupBy("doc", "row").agg(F.collect_list(F.struct("first", "end")).alias("spans"))


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """The text without the byte ranges, the bytes removed, and how many runs they form."""
    kept, at, removed, runs = [], 0, 0, 0
    for first, end in sorted(spans):
        if first > at or not runs:
            runs += 1
            kept.append(text[at:first])
        removed += max(0, end - max(first, at))
        at = max(at, end)
    return b"".join([*kept, text[at:]]), removed, runs


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    Documents are ordered by id, those without one first, then by a hash.
    Null texts are empty; texts shorter than ``length`` never change. Rows that repeat both
    id and text count as one document and get the same result. A cut may fall inside a
    character, so ``kept`` is binary. Columns of ``docs`` called like the new ones are replaced.
    """
    if length < 2 * _GRAM:
        raise ValueError(f"length must be at least {2 * _GRAM}")
    own, (own_id, own_text) = set_aside(docs, id_col, text_col)
    return _cut_rows(own, length, own_id, own_text).select(
        *as_given(docs, "n_bytes", "n_removed", "n_spans", "kept"), F.octet_length(F.coalesce(own_text, F.lit(""))).cast("bigint").alias("n_bytes"),
        "_cut.n_removed", "_cut.n_spans", "_cut.kept")


def _cut_rows(own: DataFrame, length: int, id_col: str, text_col: str, as_text: bool = False) -> DataFrame:
    """``own`` with ``_cut``: bytes removed, runs removed, and the bytes that stay.

    With ``as_text`` these are a string, without the characters that a cut has split.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Rows also deal out what is settled, so copies of a text must not share a number.
    keyed = own.withColumn("doc", F.coalesce(F.col(id_col).cast("bigint"), F.lit(_NO_ID))).withColumn(
        "row", F.xxhash64("doc", text))
    spans = repeated_spans(keyed, length, text_col)

    @F.arrow_udf(f"n_removed bigint, n_spans bigint, kept {'string' if as_text else 'binary'}")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = [cut_spans(t.as_buffer().to_pybytes(), [(s["first"], s["end"]) for s in r.as_py() or []])
                for t, r in zip(texts, ranges)]
        kept, removed, runs = zip(*rows) if rows else ((), (), ())
        if as_text:
            kept = [k.decode("utf-8", "ignore") for k in kept]
        return pa.StructArray.from_arrays([pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
                                           pa.array(kept, pa.string() if as_text else pa.binary())],
                                          names=["n_removed", "n_spans", "kept"])

    # Called non-deterministic, a filter on the result does not run the function once more.
    return keyed.join(spans, ["doc", "row"], "left").withColumn(
        "_cut", cut.asNondeterministic()(text.cast("binary"), F.col("spans")))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated strings cut from ``text``; documents left with nothing go.

    Characters that a cut has split are dropped. Texts without repeats, null and empty ones
    included, stay as they are. A column ``n_chars`` is set to the new length where it exists.
    """
    own, (doc_id, text) = set_aside(docs, "doc_id", "text")
    cut = _cut_rows(own, length, doc_id, text, as_text=True).where("_cut.n_removed = 0 or octet_length(_cut.kept) > 0")
    was_cut = F.col("_cut.n_removed") > 0
    changed = cut.withColumn(text, F.when(was_cut, F.col("_cut.kept")).otherwise(F.col(text)))
    if "n_chars" in docs.columns:
        _, (n_chars,) = set_aside(docs, "n_chars")
        changed = changed.withColumn(n_chars, F.when(
            was_cut, F.length(text).cast(docs.schema["n_chars"].dataType)).otherwise(F.col(n_chars)))
    return changed.select(as_given(docs))
