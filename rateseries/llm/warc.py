"""Web pages as WARC archives: written in order by many tasks, and read back.

Rows are sorted by range of page id, so each task writes a run of pages to files of its own and
starts a new file at a given compressed size. Pages partitioned alike give the same bytes. Tasks write
under temporary names; a manifest that Spark commits says which of these count, a second pass
gives them their final names, and the final manifest appears last. Readers open only files
that it names, so those of lost or repeated tasks do no harm.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rateseries.llm.words import bound_batches

#: Compressed bytes after which a new file starts.
FILE_BYTES = 128 << 20
#: Payloads from this size on are stored once.
REVISIT_BYTES = 1_000
#: Stands for the time of capture, which pages do not carry.
WARC_DATE = "1970-01-01T00:00:00Z"

FILES = "staged string, name string, records long, bytes long"
RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string,"
    " payload binary"
)


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI that Spark uses, and the path in it."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def _fields(pairs: dict[str, object]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in pairs.items() if value is not None).encode() + b"\r\n"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record, compressed on its own. A revisit keeps the response's headers only."""
    http = b"HTTP/1.1 200 OK\r\n" + _fields(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    )
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": None if page_id is None else f"<urn:page:{page_id}>",
        "WARC-Date": WARC_DATE,
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return gzip.compress(b"WARC/1.1\r\n" + _fields(head) + block + b"\r\n\r\n", 6, mtime=0)


def _in_order(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``refers_to`` in the order of the archives.

    Which pages revisit others is settled on digests alone. These rows then travel with the
    pages in one shuffle and come before them, with a null ``url`` and ``html``.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    large = pages.filter(F.octet_length("html") >= REVISIT_BYTES).select("page_id", F.sha1(F.encode("html", "utf-8")).alias("digest"))
    repeated = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = large.join(repeated, "digest").filter("page_id is null or page_id < refers_to")
    rows = pages.withColumns({"digest": F.lit(None).cast("string"), "refers_to": F.lit(None).cast("long")})
    both = rows.unionByName(revisits.select("page_id", "digest", "refers_to").distinct(), allowMissingColumns=True)
    return both.repartitionByRange("page_id").sortWithinPartitions(
        "page_id", F.desc_nulls_last("digest"), F.asc_nulls_first("url"), "html"
    )


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES) -> None:
    """Write a record for each of ``pages`` (``page_id``, ``url``, ``html``; other columns are
    ignored) to a new ``folder``, which all executors reach.

    The payload is ``html`` in UTF-8, null as empty. Of pages with equal payloads of at least
    ``REVISIT_BYTES``, that with the largest ``page_id`` is the response and the others revisit
    it. Rows that repeat a ``page_id`` are written each; such a row without ``page_id`` has a
    record without an id, and without ``url`` one without an address. Line breaks in a ``url`` are percent-encoded.
    """
    spark = pages.sparkSession
    bound_batches(spark)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        system, root = file_system(folder)
        system.create_dir(f"{root}/archives")
        out, n, done, at, revisits = None, 0, [], (), {}

        def close() -> None:
            name = f"archives/{task.partitionId():06d}-{len(done):06d}.warc.gz"
            done.append((out.name, name, n, out.tell()))
            out.close()

        for batch in batches:
            for page_id, url, html, digest, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                if at != (page_id,):
                    at, revisits = (page_id,), {}
                if digest is not None:
                    revisits[digest] = refers_to
                    continue
                if out is None:
                    out, n = _Staged(system, root, f"archives/{task.taskAttemptId()}-{len(done)}.tmp"), 0
                payload = html.encode()
                known = revisits.get(hashlib.sha1(payload).hexdigest()) if revisits else None
                out.write(record(page_id, url, payload, known))
                n += 1
                if out.tell() >= file_bytes:
                    close()
                    out = None
        if out is not None:
            close()
        yield pa.RecordBatch.from_pylist([dict(zip(("staged", "name", "records", "bytes"), row)) for row in done], _FILES)

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        for batch in batches:
            for staged, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                # a task that runs again finds its files renamed
                if system.get_file_info(f"{root}/{staged}").type != fs.FileType.NotFound:
                    system.move(f"{root}/{staged}", f"{root}/{name}")
            yield batch

    _in_order(pages).select("page_id", "url", "html", "digest", "refers_to").mapInArrow(write, FILES).write.parquet(f"{folder}/staged")
    spark.read.parquet(f"{folder}/staged").mapInArrow(publish, FILES).write.parquet(f"{folder}/manifest")


_FILES = pa.schema([("staged", pa.string()), ("name", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])


class _Staged:
    """A file under its temporary name."""

    def __init__(self, system: fs.FileSystem, root: str, name: str):
        self.name, self.stream = name, system.open_output_stream(f"{root}/{name}", compression=None)
        self.write, self.tell, self.close = self.stream.write, self.stream.tell, self.stream.close


def _headers(lines: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while line := lines.readline().rstrip(b"\r\n"):
        name, _, value = line.decode().partition(": ")
        found[name] = value
    return found


def records(archive: io.BufferedIOBase) -> Iterator[dict]:
    """The records of an uncompressed archive as rows of ``RECORDS``, one at a time. A payload
    that does not have its digest raises an error."""

    def page(name: str) -> int | None:
        return int(head[name].strip("<>").rpartition(":")[2]) if name in head else None

    while archive.readline():
        head = _headers(archive)
        block = io.BytesIO(archive.read(int(head["Content-Length"])))
        archive.read(4)
        block.readline()
        http = _headers(block)
        digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:"))
        payload = block.read() if head["WARC-Type"] == "response" else None
        if payload is not None and hashlib.sha1(payload).digest() != digest:
            raise ValueError(f"damaged record {head.get('WARC-Record-ID')}")
        yield {
            "page_id": page("WARC-Record-ID"),
            "url": head.get("WARC-Target-URI"),
            "record_type": head["WARC-Type"],
            "refers_to": page("WARC-Refers-To"),
            "payload_bytes": int(http["Content-Length"]),
            "payload_digest": digest.hex(),
            "payload": payload,
        }


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives in ``folder``: ``page_id``, ``url``, ``record_type``,
    ``refers_to``, ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) of the full payload,
    and the ``payload``, which revisits lack and which is null unless asked for."""
    schema = pa.schema(
        [
            *[("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())],
            *[("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())],
        ]
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = file_system(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with system.open_input_stream(f"{root}/{name}", compression=None) as stream, gzip.open(stream) as archive:
                    for row in records(archive):
                        if not with_payload:
                            row["payload"] = None
                        rows.append(row)
                        size += 200 + len(row["payload"] or b"")
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.parquet(f"{folder}/manifest").select("name")
    parallel = max(spark.sparkContext.defaultParallelism, 1)
    return files.repartition(parallel, "name").mapInArrow(read, RECORDS)
