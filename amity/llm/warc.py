"""WARC archives of web captures with a two-level index.

Captures are written as gzip members, one record each, so any record can be read by its
byte range. A page whose payload another page already carries is written as a revisit
record, which names the capture to look at and repeats digest and length but no payload.

The index lists every record under its reversed-host URL key. Entries are sorted by key
over all files, cut into blocks that are compressed on their own, and a small directory
keeps the first key and the byte range of each block. A lookup bisects the list of index
files, then that file's directory, unpacks one block, and reads the record's byte range.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from amity.llm.storage import new_name, open_folder
from amity.session import shared_folder

BLOCK_ENTRIES = 1000
_DATE = "2000-01-01T00:00:00Z"


def url_key(url: str | None) -> str:
    """The sort key of a URL: host labels reversed, then port, path and query, lower-cased.

    Fragments, user names, a leading ``www`` and the scheme are left out. A text that is
    not a URL is its own key; a null URL has an empty one.
    """
    text = (url or "").strip()
    try:
        parts = urlsplit(text)
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return text.lower()
    if not host:
        return text.lower()
    port_part = f":{port}" if port and port not in (80, 443) else ""
    return (",".join(reversed(host.split("."))) + port_part + ")" + (parts.path or "/")
            + (f"?{parts.query}" if parts.query else "")).lower()


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                date: str = _DATE) -> bytes:
    """One WARC record: a response with the payload, or a revisit of ``refers_to`` without it."""
    revisit = refers_to is not None
    target = re.sub(r"[\r\n]+", " ", url or "")
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}", f"X-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response"]
    if page_id is not None:
        head.append(f"X-Page-ID: {page_id}")
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"X-Refers-To-Page-ID: {refers_to}"]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if revisit else payload)
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record; a response's payload is held against its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")
    headers = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines[1:])
    payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]
    if headers["WARC-Type"] == "response" and f"sha1:{sha1_base32(payload)}" != headers["WARC-Payload-Digest"]:
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    return headers, payload


_ENTRY = "url_key string, url string, data_file string, at bigint, size bigint"


def write_archives(pages: DataFrame, folder: str | None = None, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write one record per row; returns the index entries, one per record.

    Among equal payloads the capture with the largest id is the response, and the others
    revisit it. A null payload is empty. Rows that repeat the largest id are responses
    too; rows without an id are responses unless their payload has a capture with an id.
    """
    spark = pages.sparkSession
    folder = folder or shared_folder(spark, "warc")
    html = F.coalesce(html_col, F.lit(""))
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        html.alias("html"))
    # Only ids and digests are compared; the pages themselves meet their role by id.
    digests = rows.select("page_id", F.sha2("html", 256).alias("digest")).checkpoint(eager=True)
    shared = (digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n").checkpoint(eager=True))
    revisits = (digests.join(shared, "digest").where("page_id is null or page_id <> refers_to")
                .where("refers_to is not null").select("page_id", "digest", "refers_to").distinct())
    with_digest = rows.withColumn("digest", F.sha2("html", 256))
    named = with_digest.join(revisits.where("page_id is not null"), ["page_id", "digest"], "left")
    nameless = (with_digest.where("page_id is null").select("url", "html", "digest")
                .join(revisits.where("page_id is null").drop("page_id"), "digest", "left")
                .select(F.lit(None).cast("bigint").alias("page_id"), "url", "html", "refers_to"))
    todo = named.where("page_id is not null").select("page_id", "url", "html", "refers_to").unionByName(nameless)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = open_folder(folder)
        files.create_dir(base, recursive=True)
        name, at, out = new_name(base, ".warc.gz"), 0, None
        try:
            for batch in batches:
                if not len(batch):
                    continue
                out = out or files.open_output_stream(name, compression=None)
                entries = []
                for page_id, url, page, refers_to in zip(*(batch.column(i) for i in range(4))):
                    member = gzip.compress(make_record(
                        page_id.as_py(), url.as_py(), page.as_buffer().to_pybytes(), refers_to.as_py()), 4, mtime=0)
                    out.write(member)
                    entries.append((url_key(url.as_py()), url.as_py(), name, at, len(member)))
                    at += len(member)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*entries), (
                        pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()))],
                    names=["url_key", "url", "data_file", "at", "size"])
        finally:
            if out:
                out.close()

    return todo.mapInArrow(write, _ENTRY).checkpoint(eager=True).withColumn("folder", F.lit(folder))


def write_index(entries: DataFrame, folder: str | None = None, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """Sort the entries by key into compressed blocks; returns one row per index file.

    ``first_key`` and ``last_key`` are the file's ends; its block directory lies beside it.
    """
    folder = folder or shared_folder(entries.sparkSession, "warc-index")
    ordered = (entries.select("url_key", "url", "data_file", "at", "size", "folder")
               .repartitionByRange("url_key", "data_file", "at").sortWithinPartitions("url_key", "data_file", "at"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns)))
        files, base = open_folder(folder)
        block = [row for _, row in zip(range(block_entries), rows)]
        if not block:
            return
        files.create_dir(base, recursive=True)
        name, at, directory = new_name(base, ".cdx"), 0, []
        with files.open_output_stream(name, compression=None) as out:
            while block:
                packed = gzip.compress("\n".join(map(json.dumps, block)).encode(), 6, mtime=0)
                out.write(packed)
                directory.append((block[0][0], at, len(packed)))
                at, last = at + len(packed), block[-1][0]
                block = [row for _, row in zip(range(block_entries), rows)]
        with files.open_output_stream(name + ".directory") as out:
            out.write(json.dumps(directory).encode())
        yield pa.RecordBatch.from_pylist([{"index_file": name, "first_key": directory[0][0], "last_key": last}])

    return ordered.mapInArrow(write, "index_file string, first_key string, last_key string").checkpoint(
        eager=True).withColumn("index_folder", F.lit(folder))


class IndexFile:
    """One sorted index file, opened for lookups."""

    def __init__(self, folder: str, index_file: str) -> None:
        self.files, _ = open_folder(folder)
        self.index_file = index_file
        with self.files.open_input_file(index_file + ".directory") as source:
            self.directory = json.loads(source.read())
        self.first_keys = [row[0] for row in self.directory]
        self.block_read: tuple[int, list] = (-1, [])

    def _block(self, number: int) -> list:
        if self.block_read[0] != number:
            _, at, size = self.directory[number]
            with self.files.open_input_file(self.index_file) as source:
                packed = source.read_at(size, at)
            self.block_read = number, [json.loads(line) for line in gzip.decompress(packed).split(b"\n")]
        return self.block_read[1]

    def entries(self, key: str) -> Iterator[list]:
        """All entries of a key, which may run over several blocks."""
        number = max(0, bisect_left(self.first_keys, key) - 1)
        while number < len(self.directory) and self.first_keys[number] <= key:
            block = self._block(number)
            start = bisect_left(block, key, key=lambda e: e[0])
            yield from block[start:bisect_right(block, key, key=lambda e: e[0])]
            number += 1


def read_captures(index: DataFrame, urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Every capture of the given URLs, found through the index and read by byte range.

    Returns ``(page_id, url, payload_bytes, payload_digest, record_type, refers_to, html)``;
    a revisit has no ``html``. A URL asked for twice is answered once; one without a
    capture gives no row. URLs that share a key are told apart by their text.
    """
    @F.arrow_udf("string")
    def key_of(column: pa.Array) -> pa.Array:
        return pa.array(map(url_key, column.to_pylist()), pa.string())

    asked = urls.select(F.col(url_col).cast("string").alias("url")).distinct().select(
        key_of("url").alias("url_key"), F.coalesce("url", F.lit("")).alias("url"), F.col("url").isNull().alias("no_url"))
    # One row per index file, each of which lists many captures: small enough for every task to bisect.
    files = sorted(map(tuple, index.select("first_key", "last_key", "index_folder", "index_file").collect()))
    first_keys = [f[0] for f in files]
    reach = list(accumulate((f[1] for f in files), max))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict[str, IndexFile] = {}
        for batch in batches:
            found = []
            for key, url, no_url in zip(*(c.to_pylist() for c in batch.columns)):
                near = files[bisect_left(reach, key):bisect_right(first_keys, key)]
                opened = {name: opened.get(name) or IndexFile(folder, name) for _, last, folder, name in near if last >= key}
                found += [(e[5], e[2], e[3], e[4]) for file in opened.values() for e in file.entries(key)
                          if e[1] == (None if no_url else url)]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.string(), pa.int64(), pa.int64()))],
                    names=["folder", "data_file", "at", "size"])

    places = (asked.repartitionByRange(_read_tasks(index), "url_key", "url").sortWithinPartitions("url_key")
              .mapInArrow(find, "folder string, data_file string, at bigint, size bigint"))
    return read_ranges(places)


def _read_tasks(df: DataFrame) -> int:
    # Named outright: a place is a few bytes but stands for a whole record, so Spark would merge such tasks into one.
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def read_ranges(places: DataFrame) -> DataFrame:
    """The records at the given byte ranges, each file's in the order they lie in it."""
    kinds = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "record_type": pa.string(), "refers_to": pa.int64(), "html": pa.string()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, source = None, None
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = []
                for folder, data_file, at, size in zip(*(c.to_pylist() for c in batch.slice(start, 500).columns)):
                    if name != data_file:
                        name, source = data_file, open_folder(folder)[0].open_input_file(data_file)
                    headers, payload = parse_record(gzip.decompress(source.read_at(size, at)))
                    revisit = headers["WARC-Type"] == "revisit"
                    number = {k: int(headers[h]) if h in headers else None
                              for k, h in (("page_id", "X-Page-ID"), ("refers_to", "X-Refers-To-Page-ID"))}
                    rows.append((number["page_id"], headers["WARC-Target-URI"], int(headers["X-Payload-Length"]),
                                 headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"],
                                 number["refers_to"], None if revisit else payload.decode("utf-8", "replace")))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())],
                                                     names=list(kinds))

    return places.repartitionByRange(_read_tasks(places), "data_file", "at").sortWithinPartitions("data_file", "at").mapInArrow(
        read, "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, "
              "refers_to bigint, html string")
