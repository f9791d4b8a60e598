"""Web archives (WARC) with one gzip member for each record.

Some crawlers compress a whole archive as a single gzip stream, from which no
record can be read without inflating all before it.  ``normalise_archives``
inflates such a file once, record by record, and writes every record as a gzip
member of its own.  An index beside the file tells where each record begins, so
later jobs read single records.

Archives are files of bounded size and each is one task's work.  Files are
written under a task's own name and renamed when complete, so a task that is
run again replaces its file.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.llm.tables import read_corpus_table, stored
from loomkit.session import new_run_dir

#: Payload bytes from which repeated payloads are stored as revisits.
REVISIT_BYTES = 0
#: Payload bytes in one archive.
ARCHIVE_BYTES = 32 << 20
#: Most tasks that share the archives of one run.
MAX_TASKS = 20_000
_CHUNK = 1 << 20
_LEVEL = 4
_END = b"\r\n\r\n"

INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string"


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    if "://" not in path and not path.startswith("file:"):
        return pafs.LocalFileSystem(), path
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return pafs.FileSystem.from_uri(path)


class _Replacing:
    """A file that appears under its name when it is complete."""

    def __init__(self, path: str):
        self.fs, self.path = _open(path)
        self.draft = f"{self.path}.{uuid.uuid4().hex}"
        folder = self.path.rpartition("/")[0]
        self.fs.create_dir(folder, recursive=True)

    def __enter__(self):
        self.out = self.fs.open_output_stream(self.draft, compression=None)
        return self.out

    def __exit__(self, kind, *_) -> None:
        self.out.close()
        if kind is None:
            self.fs.move(self.draft, self.path)
        else:
            self.fs.delete_file(self.draft)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _one_line(value: str) -> str:
    return " ".join(value.split())


def warc_record(record_id: str, url: str | None, payload: bytes, digest: str, revisits: str | None, date: str) -> bytes:
    """A response with its payload, or a revisit that names the record that has
    it.  Both carry the HTTP header with the payload's length.  ``date`` is in UTC,
    such as 2026-03-01T12:00:00Z."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if revisits is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if revisits is None else 'revisit'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {date}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_one_line(url)}")
    if revisits is not None:
        lines.append(f"WARC-Refers-To: <{revisits}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
              f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + _END + block + _END


def _inflated(source, start: int = 0) -> Iterator[bytes]:
    """The data of all gzip members from ``start`` on, in chunks."""
    source.seek(start)
    inflate = zlib.decompressobj(31)
    data = source.read(_CHUNK)
    while data:
        chunk = inflate.decompress(data, _CHUNK)
        if chunk:
            yield chunk
        if inflate.eof:
            data = inflate.unused_data or source.read(_CHUNK)
            inflate = zlib.decompressobj(31)
        else:
            data = inflate.unconsumed_tail or source.read(_CHUNK)


def read_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(headers, whole record)`` of each record in a stream of bytes."""
    held = bytearray()

    def need(size: int) -> bool:
        while len(held) < size:
            more = next(chunks, None)
            if more is None:
                return False
            held.extend(more)
        return True

    while need(1):
        at = held.find(_END)
        while at < 0:
            if not need(len(held) + 1):
                raise ValueError("archive ends inside a record header")
            at = held.find(_END)
        head = bytes(held[:at]).decode()
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.split("\r\n")[1:])}
        size = at + 4 + int(headers["content-length"]) + 4
        if not need(size):
            raise ValueError("archive ends inside a record")
        yield headers, bytes(held[:size])
        del held[:size]


def _payload(record: bytes) -> tuple[int, bytes]:
    """Full length of the payload, and what the record has of it."""
    block = record[record.index(_END) + 4 : -4]
    head, _, payload = block.partition(_END)
    length = next(x for x in head.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    return int(length.partition(b":")[2]), payload


def write_archives(records: DataFrame, folder: str, tasks: int, date: str) -> DataFrame:
    """Write ``archive, id, url, html, digest, revisits`` as whole-file gzip
    archives, one for each number ``archive``.  Returns the files written."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deflate, number, names, files = None, None, [], ExitStack()

        def close() -> None:
            stream.write(deflate.flush())
            files.close()

        for batch in batches:
            for archive, record_id, url, html, digest, revisits in zip(*(c for c in batch.columns)):
                if archive.as_py() != number:
                    if number is not None:
                        close()
                    number, deflate = archive.as_py(), zlib.compressobj(_LEVEL, wbits=31)
                    names.append(f"{folder}/{number:06d}.warc.gz")
                    stream = files.enter_context(_Replacing(names[-1]))
                payload = html.as_buffer().to_pybytes() if html.is_valid else b""
                stream.write(deflate.compress(
                    warc_record(record_id.as_py(), url.as_py(), payload, digest.as_py(), revisits.as_py(), date)
                ))
        if number is not None:
            close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["file"])

    # Hashing so few numbers would put many archives into one task.
    task = (F.col("archive") % tasks).cast("int")
    sorted_records = records.select("archive", "id", "url", "html", "digest", "revisits").repartitionById(tasks, task)
    return sorted_records.sortWithinPartitions("archive").mapInArrow(write, "file string")


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite gzip archives ``file`` with one member a record, under their names
    in ``folder``.  Returns the index: ``file, offset, length, record_type,
    record_id``.  The same index lies beside each archive as ``<name>.idx``."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                target = f"{folder}/{source.rpartition('/')[2]}"
                fs, path = _open(source)
                rows, offset = [], 0
                with fs.open_input_file(path) as data, _Replacing(target) as out:
                    for headers, record in read_records(_inflated(data)):
                        member = zlib.compress(record, _LEVEL, wbits=31)
                        out.write(member)
                        rows.append((target, offset, len(member), headers["warc-type"], headers["warc-record-id"][1:-1]))
                        offset += len(member)
                with _Replacing(target + ".idx") as out:
                    out.write("".join("\t".join(map(str, r[1:])) + "\n" for r in rows).encode())
                columns = list(zip(*rows)) or [()] * 5
                types = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    ["file", "offset", "length", "record_type", "record_id"],
                )

    return files.select("file").mapInArrow(rewrite, INDEX_SCHEMA)


def read_by_index(index: DataFrame) -> DataFrame:
    """Read the records that an index names, each from its own offset.

    Returns ``record_id, record_type, payload_bytes, payload_digest, refers_to``.
    The digest of a response is computed from the payload read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, name, data = [], None, None
            for file, offset, length in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if file != name:
                    if data is not None:
                        data.close()
                    fs, path = _open(file)
                    name, data = file, fs.open_input_file(path)
                data.seek(offset)
                headers, record = next(read_records(iter([zlib.decompress(data.read(length), wbits=31)])))
                size, payload = _payload(record)
                kind = headers["warc-type"]
                digest = payload_digest(payload) if kind == "response" else headers["warc-payload-digest"][5:]
                refers = headers["warc-refers-to"][1:-1] if kind == "revisit" else None
                rows.append((headers["warc-record-id"][1:-1], kind, size, digest, refers))
            if data is not None:
                data.close()
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.string(), pa.string(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["record_id", "record_type", "payload_bytes", "payload_digest", "refers_to"],
            )

    return index.select("file", "offset", "length").mapInArrow(
        read, "record_id string, record_type string, payload_bytes long, payload_digest string, refers_to string"
    )


def archived_pages(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write ``page_id, url, html`` to archives under ``folder`` and read them back.

    Of pages with equal payloads, the one with the smallest id is stored as a
    response and the others revisit it.  ``date`` is when the pages were fetched, in
    UTC; without it, records carry the time of writing.  ``pages`` is read twice and
    must give its rows in the same order, as a stored table does.

    * A null html is an empty payload.  A null url leaves out its header line.
    * Of repeated rows with one id, the first is the response.
    * A null id is written as ``null`` and comes after all others.
    """
    rows = pages.select("page_id", "url", "html").withColumns({
        "sha": F.sha1(F.coalesce(F.col("html"), F.lit(""))), "row": F.monotonically_increasing_id(),
        "bytes": F.coalesce(F.octet_length("html"), F.lit(0)).cast("long"),
    })
    first = F.min(F.struct(F.col("page_id").isNull().alias("last"), "page_id", "row"))
    equal = stored(
        rows.where(F.col("bytes") >= REVISIT_BYTES).groupBy("sha").agg(first.alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("sha", "first.page_id", "first.row"),
        "archive-payloads",
    )
    name = lambda page, row: F.concat(F.lit("urn:page:"), F.coalesce(page.cast("string"), F.lit("null")), F.lit(":"), row)
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    archives = int(total) // ARCHIVE_BYTES + 1
    records = rows.alias("r").join(equal.alias("e"), "sha", "left").select(
        F.pmod(F.xxhash64("r.row"), F.lit(archives)).alias("archive"),
        name(F.col("r.page_id"), F.col("r.row")).alias("id"), "url", F.col("html").cast("binary").alias("html"),
        _base32(F.col("sha")).alias("digest"),
        F.when(F.col("e.row") != F.col("r.row"), name(F.col("e.page_id"), F.col("e.row"))).alias("revisits"),
    )
    # A fixed number of partitions: by their few bytes, the file names alone would
    # be put into one task.
    tasks = min(archives, MAX_TASKS)
    written = stored(write_archives(records, f"{folder}/raw", tasks, date or f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"), "archive-files")
    index = stored(normalise_archives(written.repartition(tasks, "file"), f"{folder}/records"), "archive-index")
    return read_by_index(index)


def _base32(sha: Column) -> Column:
    """Base32 of a digest given as 40 hexadecimal digits."""
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    groups = [F.lpad(F.conv(F.substring(sha, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", alphabet)


def archived_page_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives hold of every page: ``page_id, payload_bytes,
    payload_digest, record_type, refers_to``."""
    read = archived_pages(read_corpus_table(spark, tables_dir, "pages"), new_run_dir(spark, "web-archive"))
    page = lambda name: F.split_part(F.col(name), F.lit(":"), F.lit(3)).try_cast("long")
    return read.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"),
    )
