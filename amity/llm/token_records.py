"""Token ids as length-delimited binary records with a separate offset index.

A data file is a run of records, each framed as

    payload length   unsigned 64 bits
    masked checksum of the length field   unsigned 32 bits
    payload          the document's id (signed 64 bits), then its token ids
    masked checksum of the payload        unsigned 32 bits

all little-endian. Token ids take 16 bits where every id of the vocabulary fits, else
32; the manifest row of the file tells. A checksum is masked (rotated, plus a constant)
so that checksums stored inside payloads do not mimic it. The index file beside a data
file holds the byte offset of each record as unsigned 64 bits, for reads in any order.

Each task writes its own files under unused names; only the files listed in the
manifest count, so a task that is lost and repeated leaves nothing twice.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from amity.llm.storage import new_name, open_folder, portions
from amity.llm.tokens import encoder
from amity.session import shared_folder

END_ID = 0
_MASK = 0xA282EAD8
_NO_ID = -(1 << 63)
MANIFEST = ("part int, data_file string, index_file string, id_bytes int, "
            "n_records bigint, n_tokens bigint")


def masked(data: bytes) -> int:
    """The CRC-32 of ``data``, rotated right by 15 bits, plus a constant."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + _MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join((size, struct.pack("<I", masked(size)), payload, struct.pack("<I", masked(payload))))


def unframe(data: memoryview, at: int) -> tuple[memoryview, int]:
    """The payload of the record at ``at`` and where the next one starts; checks both sums."""
    size, size_sum = struct.unpack_from("<QI", data, at)
    if masked(data[at:at + 8]) != size_sum:
        raise ValueError(f"damaged record length at byte {at}")
    payload = data[at + 12:at + 12 + size]
    if len(payload) != size or masked(payload) != struct.unpack_from("<I", data, at + 12 + size)[0]:
        raise ValueError(f"damaged record at byte {at}")
    return payload, at + 16 + size


def write_token_records(docs: DataFrame, tokenizer_file: str, folder: str | None = None,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, end it with id 0, and write the records in ascending id order.

    Returns the manifest, one row per data file; ``part`` orders the files. Null and empty
    texts give a record with the end id alone. Rows without an id come first; repeated
    rows are written as often as they occur. ``folder`` defaults to a new one under the
    session's checkpoint folder.
    """
    spark = docs.sparkSession
    folder = folder or shared_folder(spark, "token-records")
    ordered = (docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .select(F.spark_partition_id().alias("part"), "doc_id", "text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = encoder(tokenizer_file)
        kind = np.dtype("<u2" if code.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        files, base = open_folder(folder)
        files.create_dir(base, recursive=True)
        name = new_name(base, ".tokens")
        part, at, n_tokens, offsets = None, 0, 0, []
        with files.open_output_stream(name) as out:
            for batch in portions(batches, text=2):
                part = batch.column(0)[0].as_py()
                ids, bounds = code.encode_batch(batch.column(2))
                ids = ids.astype(kind)
                for doc_id, a, b in zip(batch.column(1).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    record = frame(struct.pack("<q", _NO_ID if doc_id is None else doc_id)
                                   + ids[a:b].tobytes() + END_ID.to_bytes(kind.itemsize, "little"))
                    out.write(record)
                    offsets.append(at)
                    at += len(record)
                    n_tokens += b - a + 1
        if part is None:
            files.delete_file(name)
            return
        with files.open_output_stream(name + ".index") as out:
            out.write(np.array(offsets, dtype="<u8").tobytes())
        yield pa.RecordBatch.from_pylist([{
            "part": part, "data_file": name, "index_file": name + ".index", "id_bytes": kind.itemsize,
            "n_records": len(offsets), "n_tokens": n_tokens}], schema=pa.schema([
                ("part", pa.int32()), ("data_file", pa.string()), ("index_file", pa.string()),
                ("id_bytes", pa.int32()), ("n_records", pa.int64()), ("n_tokens", pa.int64())]))

    manifest = ordered.mapInArrow(write, MANIFEST).checkpoint(eager=True)
    return manifest.withColumn("folder", F.lit(folder))


def read_token_records(manifest: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` per record, read from the files of ``manifest``.

    ``start`` counts the ids of all records before it in file order; ``ids`` are the
    token ids as little-endian unsigned 32-bit integers, the end id included.
    """
    # One row per file: a small table, so its running total may be made in one task.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = manifest.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    n_files = max(1, manifest.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            files, _ = open_folder(row["folder"])
            kind, start = f"<u{row['id_bytes']}", row["start"]
            with files.open_input_file(row["data_file"]) as source:
                data = memoryview(source.read_buffer())
            at, out = 0, []
            while at < len(data):
                payload, at = unframe(data, at)
                doc_id = struct.unpack_from("<q", payload)[0]
                ids = np.frombuffer(payload, dtype=kind, offset=8)
                out.append((None if doc_id == _NO_ID else doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                start += len(ids)
                if len(out) == 2000 or at == len(data):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                        names=["doc_id", "start", "n_tokens", "ids"])
                    out = []

    return placed.repartition(n_files, "part").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def read_record(folder: str, data_file: str, index_file: str, number: int, id_bytes: int) -> tuple[int | None, list[int]]:
    """One record by its number in the file, through the offset index: ``(doc_id, ids)``."""
    files, _ = open_folder(folder)
    with files.open_input_file(index_file) as index:
        index.seek(8 * number)
        at = struct.unpack("<Q", index.read(8))[0]
    with files.open_input_file(data_file) as source:
        source.seek(at)
        head = source.read(12)
        size = struct.unpack_from("<Q", head)[0]
        payload, _ = unframe(memoryview(head + source.read(size + 4)), 0)
    doc_id = struct.unpack_from("<q", payload)[0]
    return None if doc_id == _NO_ID else doc_id, np.frombuffer(payload, f"<u{id_bytes}", offset=8).tolist()
