"""What tasks do with files and batches themselves.

Files are for formats Spark has no writer for. Their paths are those of Spark settings: plain
absolute paths or URIs that ``pyarrow.fs`` can open.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it of a folder given as a path or a URI."""
    return fs.FileSystem.from_uri(uri)


def new_name(folder: str, suffix: str) -> str:
    """An unused file name: a repeated task attempt never writes over an earlier one's file."""
    return f"{folder.rstrip('/')}/part-{uuid.uuid4().hex}{suffix}"


def portions(batches: Iterator[pa.RecordBatch], text: int, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Record batches cut to about ``most`` bytes in column ``text``, one long row at least.

    Work on a column of text takes many times its size in memory for a moment.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(False).astype(np.int64))
        at = 0
        while at < len(batch):
            done = int(ends[at - 1]) if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, done + most, side="right")))
            yield batch.slice(at, upto - at)
            at = upto
