"""Removing word sequences that stand earlier in the corpus, through a De Bruijn graph of words.

Every ``length`` consecutive words form an edge of the graph, which joins the words without
the last one to the words without the first. An edge that several places share is a repeat.
Repeated edges that follow each other in a text, and whose earliest copies follow each other
too, are one path without branches: a long repeated span, kept as where it starts, how long
it is, and where in which document it stood first.

Paths are put together in steps that keep the shuffled data small:

* Exact copies of whole texts are settled first, by digest.
* Only places whose surroundings repeat are looked at. Each edge is filed under the smallest
  hash of the short sequences inside it, its anchor; an anchor that occurs once rules its
  edges out.
* Neighbouring edges with one anchor travel as a run. A run that stands earlier as a whole is a
  piece of a path; only the first of equal runs is taken apart into edges.
* A task settles what repeats inside its own batch and sends on the earliest place. So a
  passage that every document holds reaches its reducer once per batch, not once per document.
* Reducers read their rows sorted and remember one row, whatever the size of a group.

Edges are compared by two independent hashes, 96 bits together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.columns import as_given, set_aside
from amity.llm.repeats import repeated_keys, text_bytes
from amity.llm.storage import portions
from amity.session import saved

_ANCHOR = 5  # words of the short sequences that are hashed
_SLICE = 1 << 20
_NO_ID = -(1 << 63)
_ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_LONGEST_RUN = 64
_PACKED = np.dtype([("one", "<i8"), ("two", "<i4")])
_SPAN = pa.struct([(name, pa.int64()) for name in ("first_word", "n_words", "source_id", "source_word")])
_CUT = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string()), ("repeats", pa.list_(_SPAN))])


@lru_cache(maxsize=4)
def _powers(odd: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.concatenate((np.ones(1, np.uint64), np.full(n - 1, base, np.uint64))))
                 for base in (odd, pow(odd, -1, 1 << 64)))


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(29))


def word_hashes(text: bytes, odd: int) -> np.ndarray:
    """A 64-bit hash of every word; words are what ASCII white space separates."""
    data, found, at = np.frombuffer(text, np.uint8), [np.empty(0, np.uint64)], 0
    while at < len(data):
        width = _SLICE
        while True:  # a slice ends at white space, so a very long word makes it longer
            part = data[at:at + width]
            space = (part == 32) | ((part >= 9) & (part <= 13))
            if at + width >= len(data) or space.any():
                break
            width *= 2
        if at + width < len(data):
            part = part[:len(part) - int(np.argmax(space[::-1]))]
            space = space[:len(part)]
        edge = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).view(np.int8)))
        power, inverse = _powers(odd, 1 << max(20, len(part).bit_length()))
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((part + np.uint64(1)) * power[:len(part)])))
        first, end = edge[::2], edge[1::2]
        found.append(_mixed((total[end] - total[first]) * inverse[first] + (end - first).astype(np.uint64)))
        at += len(part)
    return np.concatenate(found)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive words, from the hashes of the words."""
    if len(words) < length:
        return np.empty(0, np.uint64)
    out, done, width = None, 0, 1
    part = words
    while True:
        if length & width:
            n = len(words) - length + 1
            piece = part[done:done + n]
            out = piece if out is None else _mixed(out * np.uint64(0xA0761D6478BD642F) + piece)
            done += width
        if done == length:
            return out
        part = _mixed(part[:-width] * np.uint64(0xE7037ED1A0B428DB) + part[width:])
        width *= 2


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``width`` consecutive values."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[:len(values) - (width - done)], values[width - done:]) if done < width else values


def edge_anchors(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of every edge, and the anchors once for each place in the text that gives one."""
    if len(words) < length:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    short, width = sequence_hashes(words, _ANCHOR), length - _ANCHOR + 1
    anchors = _sliding(short, width, np.minimum)
    beyond = np.zeros(width - 1, np.uint64)
    return anchors, short[short == _sliding(np.concatenate((beyond, anchors, beyond)), width, np.maximum)]


_PATHS = "doc bigint, row bigint, start bigint, edges bigint, source bigint, source_start bigint"
_RUNS = "one bigint, hashes binary, " + _PATHS
_EDGES = "one bigint, two bigint, " + _PATHS


def paths(places: np.ndarray) -> np.ndarray:
    """Joins what goes on in the text and at its source alike.

    Rows are document, row, start, edges, source and the start there; so are the results.
    """
    places = places[np.lexsort(places.T[2::-1])]
    places = places[np.concatenate(([True], (places[1:] != places[:-1]).any(axis=1)))[:len(places)]]
    doc, row, start, edges, source, source_start = places.T
    follows = ((doc[1:] == doc[:-1]) & (row[1:] == row[:-1]) & (source[1:] == source[:-1])
               & (start[1:] == start[:-1] + edges[:-1]) & (source_start[1:] == source_start[:-1] + edges[:-1]))
    first = np.flatnonzero(np.concatenate(([True], ~follows)))[:len(places)]
    joined = places[first]
    joined[:, 3] = np.add.reduceat(edges, first) if len(first) else []
    return joined


def later_paths(places: np.ndarray, same: np.ndarray) -> np.ndarray:
    """The paths of all places but the earliest of each group, which rows that repeat may hold twice.

    Rows are document, row, start and edges, sorted by group and place; ``same`` tells for each
    row but the first whether it belongs to the group of the one before.
    """
    leads = np.concatenate(([True], ~same))[:len(places)]
    source = places[leads][np.cumsum(leads) - 1]
    later = (places[:, :3] != source[:, :3]).any(axis=1)
    return paths(np.column_stack((places, source[:, 0], source[:, 2]))[later])


def _settled(schema: str, found: np.ndarray) -> pa.RecordBatch:
    """Rows for paths whose source is known. They need no particular task, so texts deal them out."""
    names = [part.split()[0] for part in _PATHS.split(", ")]
    columns = dict(zip(names, (pa.array(c) for c in found.T.copy())), one=pa.array(found[:, 1].copy()))
    kinds = {part.split()[0]: pa.binary() if part.endswith("binary") else pa.int64() for part in schema.split(", ")}
    return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(len(found), kind)) for c, kind in kinds.items()], names=list(kinds))


def _open(schema: str, keys: list[pa.Array], places: np.ndarray) -> pa.RecordBatch:
    """Rows for places, sorted by key and place, whose earlier equals may be in other batches."""
    names = [part.split()[0] for part in schema.split(", ")]
    return pa.RecordBatch.from_arrays([*keys, *(pa.array(c) for c in places.T.copy()), *[pa.nulls(len(places), pa.int64())] * 2], names=names)


def _run_rows(texts: DataFrame, length: int) -> DataFrame:
    """Runs of neighbouring edges with the same repeated anchor, as the hashes of their edges."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, text=2):
            found = [np.empty((0, 6), np.int64)]
            for doc, row, text, keys in zip(batch.column("doc").to_numpy(), batch.column("row").to_numpy(), text_bytes(batch),
                                            batch.column("keys")):
                words = word_hashes(text, _ODD[0])
                anchors = edge_anchors(words, length)[0]
                start = np.flatnonzero(np.isin(anchors, keys.values.to_numpy().view(np.uint64)))
                hashes = (sequence_hashes(w, length)[start].view(np.int64) for w in (words, word_hashes(text, _ODD[1])))
                found.append(np.column_stack((*hashes, np.full(len(start), doc), np.full(len(start), row), start,
                                              anchors[start].view(np.int64))))
            edges = np.concatenate(found)
            if not len(edges):
                continue
            goes_on = (edges[1:, [2, 3, 5]] == edges[:-1, [2, 3, 5]]).all(axis=1) & (edges[1:, 4] == edges[:-1, 4] + 1)
            first = np.flatnonzero(np.concatenate(([True], ~goes_on)))
            # Text that repeats itself has one anchor throughout, so runs also end after a while.
            nth = (np.arange(len(edges)) - np.repeat(first, np.diff(first, append=len(edges)))) % _LONGEST_RUN
            first = np.flatnonzero(nth == 0)
            sizes = np.diff(first, append=len(edges))
            salt = (nth + 1).astype(np.uint64) * np.uint64(_ODD[0])
            one, two = (np.add.reduceat(_mixed(edges[:, i].view(np.uint64) ^ salt), first).view(np.int64) for i in (0, 1))
            places = np.column_stack((edges[first, 2:5], sizes))
            order = np.lexsort((*places.T[2::-1], two, one))
            same = (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1])
            yield _settled(_RUNS, later_paths(places[order], same))
            lead = order[np.concatenate(([True], ~same))]
            packed = np.rec.fromarrays((edges[:, 0], edges[:, 1].astype(np.int32)), dtype=_PACKED).tobytes()
            size = _PACKED.itemsize
            hashes = pa.array([packed[a * size:(a + n) * size] for a, n in zip(first[lead].tolist(), sizes[lead].tolist())], pa.binary())
            yield _open(_RUNS, [pa.array(one[lead]), hashes], places[lead])

    return texts.mapInArrow(run, _RUNS)


def _edge_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Settles whole runs that stand earlier, and takes the others apart; from runs sorted by key and place."""
    held = None
    for batch in batches:
        settled = batch.column("source").is_valid()
        done = batch.filter(settled)
        yield _settled(_EDGES, np.column_stack([done.column(i).to_numpy() for i in range(2, 8)]))
        part, fresh = batch.filter(pc.invert(settled)), 0
        if held is not None:
            part, fresh = pa.Table.from_batches([held, part]).combine_chunks().to_batches()[0], 1
        if not len(part):
            continue
        same = pc.and_(pc.equal(part.column(0)[1:], part.column(0)[:-1]), pc.equal(part.column(1)[1:], part.column(1)[:-1])).to_numpy(False)
        places = np.column_stack([part.column(i).to_numpy() for i in range(2, 6)])
        yield _settled(_EDGES, later_paths(places, same))
        lead = np.flatnonzero(np.concatenate(([True], ~same)))
        held = part.slice(int(lead[-1]), 1)
        lead = lead[fresh:]  # the first one went out with the batch before
        edges = np.frombuffer(b"".join(part.column(1).take(pa.array(lead)).to_pylist()), _PACKED)
        owner = np.repeat(lead, places[lead, 3])
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(places[lead, 3]) - places[lead, 3], places[lead, 3])
        single = np.column_stack((places[owner, 0], places[owner, 1], places[owner, 2] + nth, np.ones(len(owner), np.int64)))
        one, two = edges["one"], edges["two"].astype(np.int64)
        order = np.lexsort((*single.T[2::-1], two, one))
        same = (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1])
        yield _settled(_EDGES, later_paths(single[order], same))
        lead = order[np.concatenate(([True], ~same))[:len(order)]]
        yield _open(_EDGES, [pa.array(one[lead]), pa.array(two[lead])], single[lead])


def _later_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The paths of all edges but the earliest of equal ones, from edges sorted by key and place."""
    names = [part.split()[0] for part in _PATHS.split(", ")]
    lead = np.empty((0, 6), np.int64)
    for batch in batches:
        settled = batch.column("source").is_valid()
        yield batch.filter(settled).select(names)
        part = batch.filter(pc.invert(settled))
        edges = np.concatenate((lead, np.column_stack([part.column(i).to_numpy() for i in range(6)])))
        if not len(edges):
            continue
        same = (edges[1:, :2] == edges[:-1, :2]).all(axis=1)
        yield _settled(_PATHS, later_paths(edges[:, 2:], same))
        last = int(np.flatnonzero(np.concatenate(([True], ~same)))[-1])
        lead = edges[last:last + 1]


def exact_copies(texts: DataFrame) -> DataFrame:
    """``(doc, row, original)`` of every text that equals an earlier one as a whole."""
    whole = texts.select("doc", "row", F.sha2("text", 256).alias("whole"))
    place = F.struct("doc", "row")
    # Saved, so that the planner can split the rows of a text with very many copies.
    first = saved(whole.groupBy("whole").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last"))
    return (whole.join(first, "whole").where(place != F.col("first"))
            .select("doc", "row", F.col("first.doc").alias("original")).distinct())


def repeated_paths(texts: DataFrame, length: int) -> DataFrame:
    """``(doc, row, paths)`` of each text with words that stand earlier.

    ``texts`` has ``doc`` and ``row``, which order and name the texts, and ``text`` in UTF-8.
    """
    place = ["doc", "row", "start"]
    anchors = (repeated_keys(texts, lambda text: edge_anchors(word_hashes(text, _ODD[0]), length)[1])
               .groupBy("doc", "row").agg(F.collect_set("key").alias("keys")))
    return (_run_rows(texts.join(anchors, ["doc", "row"]), length)
            .repartition("one").sortWithinPartitions("one", *place).mapInArrow(_edge_rows, _EDGES)
            .repartition("one").sortWithinPartitions("one", "two", *place).mapInArrow(_later_edges, _PATHS)
            .groupBy("doc", "row").agg(F.collect_list(F.struct("start", "edges", "source", "source_start")).alias("paths")))


def words_outside(words: list[bytes], first: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """The words that no span covers."""
    if not len(first):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + sizes, -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]


def remove_repeated_words(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words inside ``length`` consecutive ones that also start earlier.

    Adds ``n_words``, ``n_removed``, ``kept_text`` (the words that stay, joined by one space) and
    ``repeats``: each removed span's ``first_word`` and ``n_words``, and the document and word
    where that text stands earlier. Spans may overlap. A column of ``docs`` that has one of these
    names is replaced.

    Documents are ordered by their whole-number id, those without one first, then by a hash of
    the text. Null texts have no words; texts of fewer than ``length`` words never change. Rows that repeat
    both id and text count as one document and get the same result.
    """
    if length < _ANCHOR:
        raise ValueError(f"length must be at least {_ANCHOR}")
    own, (own_id, own_text) = set_aside(docs, id_col, text_col)
    text = F.coalesce(F.col(own_text), F.lit("")).cast("binary")
    keyed = own.withColumn("doc", F.coalesce(F.col(own_id).cast("bigint"), F.lit(_NO_ID))).withColumn(
        "row", F.shiftrightunsigned(F.xxhash64(text), 33))  # tells texts with the same id apart
    copies = saved(exact_copies(keyed.select("doc", "row", text.alias("text"))))
    # The id comes along so that all joins deal the same columns, and Spark can move the texts once.
    texts = keyed.join(copies, ["doc", "row"], "left_anti").select("doc", "row", text.alias("text"), own_id)
    found = repeated_paths(texts, length).unionByName(copies, allowMissingColumns=True)

    @F.arrow_udf("n_words bigint, n_removed bigint, kept_text string, "
                 "repeats array<struct<first_word: bigint, n_words: bigint, source_id: bigint, source_word: bigint>>")
    def cut(texts: pa.Array, later: pa.Array, originals: pa.Array) -> pa.Array:
        rows = []
        for t, found, original in zip(texts, later, originals.to_pylist()):
            words = t.as_buffer().to_pybytes().split()
            own = np.zeros((len(found.values) if found.is_valid else 0, 6), np.int64)
            if original is not None and len(words) >= length:
                own = np.array([[0, 0, 0, len(words) - length + 1, original, 0]])
            elif len(own):
                own[:, 2:] = np.column_stack([found.values.field(i).to_numpy() for i in range(4)])
                own = paths(own)
            kept = words_outside(words, own[:, 2], own[:, 3] + length - 1)
            spans = [{"first_word": a, "n_words": b + length - 1, "source_id": None if s == _NO_ID else s, "source_word": w}
                     for a, b, s, w in own[:, 2:].tolist()]
            rows.append({"n_words": len(words), "n_removed": len(words) - len(kept), "kept_text": b" ".join(kept).decode(),
                         "repeats": spans})
        return pa.array(rows, _CUT)

    added = ["n_words", "n_removed", "kept_text", "repeats"]
    result = keyed.join(found, ["doc", "row"], "left").withColumn("_cut", cut.asNondeterministic()(text, F.col("paths"), F.col("original")))
    return result.select(*as_given(docs, *added),
                         *[F.col(f"_cut.{name}") for name in added])
