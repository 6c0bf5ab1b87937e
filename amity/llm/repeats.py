"""Finding the keys that several places of a corpus share, without a task for all places of one."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from amity.llm.storage import portions

_KEYS = "deal bigint, key bigint, doc bigint, row bigint"


def text_bytes(batch: pa.RecordBatch) -> list[bytes]:
    """The column ``text`` in UTF-8."""
    return [t.as_buffer().to_pybytes() for t in batch.column("text")]


def _numbers(n: int, **columns: np.ndarray) -> pa.RecordBatch:
    names = [part.split()[0] for part in _KEYS.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[c], pa.int64()) if c in columns else pa.nulls(n, pa.int64()) for c in names], names=names)


def repeated_keys(texts: DataFrame, keys_of: Callable[[bytes], np.ndarray]) -> DataFrame:
    """``(doc, row, key)`` for every place whose key another place has too.

    ``texts`` has ``doc``, ``row`` and ``text``, none null; ``keys_of`` gives a text's keys, one 64-bit number per
    place. Keys that repeat within a batch are settled there and dealt by text. One row without a text
    stands for them among the other batches' rows, so a key that every text has reaches its
    reducer once per batch.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, text=2):
            keys = [keys_of(t).view(np.int64) for t in text_bytes(batch)]
            key, sizes = np.concatenate([np.empty(0, np.int64), *keys]), [len(k) for k in keys]
            doc, row = (np.repeat(batch.column(i).to_numpy(), sizes) for i in (0, 1))
            heads, back, times = np.unique(key, return_inverse=True, return_counts=True)
            many = times[back] > 1
            yield _numbers(int((~many).sum()), deal=key[~many], doc=doc[~many], row=row[~many])
            yield _numbers(int(many.sum()), deal=row[many], key=key[many], doc=doc[many], row=row[many])
            yield _numbers(int((times > 1).sum()), deal=heads[times > 1])

    return (texts.mapInArrow(run, _KEYS).repartition("deal").sortWithinPartitions("deal")
            .mapInArrow(_again, "doc bigint, row bigint, key bigint"))


def _again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The settled rows, and of the others those with a neighbour of the same key; sorted by ``deal``."""
    held = None
    for batch in batches:
        settled = batch.column("key").is_valid()
        yield batch.filter(settled).select(["doc", "row", "key"])
        part = batch.filter(pc.invert(settled))
        if held is not None:
            part = pa.Table.from_batches([held, part]).combine_chunks().to_batches()[0]
        if not len(part):
            continue
        key = part.column("deal").to_numpy()
        same = key[1:] == key[:-1]
        twice = np.concatenate((same, [False])) | np.concatenate(([False], same))
        ready = part.filter(pc.and_(pa.array(twice), part.column("row").is_valid()))
        yield pa.RecordBatch.from_arrays([ready.column(c) for c in ("doc", "row", "deal")], names=["doc", "row", "key"])
        # The next batch may go on with the last key. A row that is out already leaves only its key.
        held = _numbers(1, deal=key[-1:]) if twice[-1] else part.slice(len(part) - 1)
