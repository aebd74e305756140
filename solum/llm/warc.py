"""Deterministic sharded WARC archives: writing pages and reading them back.

Pages are cut into shards by page id so that each shard holds about the same
payload, sorted, and written as gzip members. A file is rolled when its
compressed size reaches a limit. Files appear under a temporary name and are
renamed when complete; a manifest lists them. Headers, record ids and digests
follow from the content alone, so equal input gives equal bytes, and a task
that is run again replaces its files by the same ones.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from solum.llm.staging import staged
from solum.session import run_folder

RANGES = 1 << 16
MANIFEST = "file string, shard int, part int, records long, bytes long, sha256 string"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def record_uri(page_id: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def encode_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record as a gzip member; a revisit carries headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    target = "".join(c for c in url or "" if c.isprintable())
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_uri(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
        f"X-Page-ID: {page_id}",
    ]
    if refers_to is not None:
        head += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {record_uri(refers_to)}",
            f"X-Refers-To-Page-ID: {refers_to}",
        ]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def decode_records(stream: pa.NativeFile, chunk: int = 1 << 20) -> Iterator[bytes]:
    """The uncompressed gzip members of an archive, one at a time."""
    unzip, parts, data = zlib.decompressobj(31), [], stream.read(chunk)
    while data:
        parts.append(unzip.decompress(data))
        data = unzip.unused_data if unzip.eof else b""
        if unzip.eof:
            yield b"".join(parts)
            unzip, parts = zlib.decompressobj(31), []
        data = data or stream.read(chunk)
    if any(parts):
        raise ValueError("archive ends inside a record")


def parse_record(raw: bytes) -> dict:
    """Headers and payload of one record, with its digests checked."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    length = int(http.decode().rsplit("Content-Length: ", 1)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    response = fields["WARC-Type"] == "response"
    if fields["WARC-Block-Digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
        raise ValueError(f"record {fields['WARC-Record-ID']}: block digest differs")
    if response and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']}: payload digest differs")
    refers_to = fields.get("X-Refers-To-Page-ID")
    return {
        "page_id": int(fields["X-Page-ID"]),
        "url": fields["WARC-Target-URI"],
        "payload_bytes": length,
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": int(refers_to) if refers_to else None,
        "payload": payload if response else None,
    }


class ShardWriter:
    """Writes records to files of one shard; each file is renamed when complete."""

    def __init__(self, folder: str, shard: int, roll_bytes: int):
        self.files, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.roll_bytes, self.part, self.out = shard, roll_bytes, 0, None

    def write(self, member: bytes) -> dict | None:
        """Append a record; returns the manifest row of a file that it closed."""
        done = self.close() if self.out and self.size and self.size + len(member) > self.roll_bytes else None
        if not self.out:
            self.name = f"shard-{self.shard:06d}-{self.part:05d}.warc.gz"
            self.temporary = f"{self.folder}/_{self.name}.{uuid.uuid4().hex}"
            self.out = self.files.open_output_stream(self.temporary, compression=None)
            self.size, self.records, self.digest = 0, 0, hashlib.sha256()
        self.out.write(member)
        self.size += len(member)
        self.records += 1
        self.digest.update(member)
        return done

    def close(self) -> dict:
        self.out.close()
        self.files.move(self.temporary, f"{self.folder}/{self.name}")
        self.out, self.part = None, self.part + 1
        return {
            "file": self.name,
            "shard": self.shard,
            "part": self.part - 1,
            "records": self.records,
            "bytes": self.size,
            "sha256": self.digest.hexdigest(),
        }


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """``page_id, url, payload, shard, digest, refers_to`` of every page.

    Among equal payloads of at least ``least_bytes``, the smallest id keeps the
    payload and the others refer to it.
    """
    long = F.octet_length("payload") >= least_bytes
    first = staged(
        pages.where(long).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("copies")),
        "warc-payloads",
    ).where("copies > 1")
    return pages.join(first.drop("copies"), (pages["digest"] == first["digest"]) & long, "left").select(
        "page_id",
        "url",
        "payload",
        "shard",
        pages["digest"],
        F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("refers_to"),
    )


def with_shards(pages: DataFrame, shard_bytes: int) -> DataFrame:
    """Add ``shard``: consecutive page ids, cut where a shard reaches ``shard_bytes``.

    Payload sizes are summed over at most ``RANGES`` equal id ranges, and a
    shard is a run of ranges. The cuts depend on the table alone, not on how it
    is partitioned.
    """
    low, high = pages.agg(F.min("page_id"), F.max("page_id")).first()
    if low is None:
        return pages.withColumn("shard", F.lit(0))
    id_range = F.floor((F.col("page_id") - low) / ((high - low) // RANGES + 1)).cast("long").alias("range")
    sums = pages.groupBy(id_range).agg(F.sum(F.octet_length("payload") + 500).alias("size"))
    shards, shard, held = [], 0, 0
    for row in sums.orderBy("range").collect():
        if held and held + row["size"] > shard_bytes:
            shard, held = shard + 1, 0
        held += row["size"]
        shards.append((row["range"], shard))
    table = pages.sparkSession.createDataFrame(shards, "range long, shard int")
    return pages.withColumn("range", id_range).join(F.broadcast(table), "range").drop("range")


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_revisit_bytes: int = 100,
    shard_bytes: int = 256 << 20,
    roll_bytes: int = 1 << 30,
    date: str = "2024-01-01T00:00:00Z",
) -> DataFrame:
    """Write one WARC record per page under ``folder`` and return the manifest.

    ``folder`` is a new path that every executor can reach (a URI such as
    ``file:///...`` or ``hdfs://...``). A null payload counts as empty. Pages
    without an id are left out; rows that repeat an id get a record each. An
    empty table gives an empty manifest. ``date`` is written to all records.
    The manifest is stored in ``folder/manifest`` after all files are complete;
    files that it does not name are leftovers of lost tasks.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).cast("binary").alias("payload"),
    ).where("page_id is not null")
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    files, path = fs.FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)
    sharded = revisits(with_shards(rows, shard_bytes), least_revisit_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("file", pa.string()), ("shard", pa.int32()), ("part", pa.int32()), ("records", pa.int64())]
            + [("bytes", pa.int64()), ("sha256", pa.string())]
        )
        writer, done = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if writer is None or writer.shard != row["shard"]:
                    if writer:
                        done.append(writer.close())
                    writer = ShardWriter(folder, row["shard"], roll_bytes)
                member = encode_record(
                    row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"], date
                )
                closed = writer.write(member)
                if closed:
                    done.append(closed)
        if writer:
            done.append(writer.close())
        yield pa.RecordBatch.from_pylist(done, schema=schema)

    manifest = (
        sharded.repartition("shard")
        .sortWithinPartitions("shard", "page_id", "url", "digest")
        .mapInArrow(write, MANIFEST)
    )
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives that the manifest of ``folder`` names, digests checked.

    ``payload`` is null for a revisit; ``refers_to`` names the page that holds it.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    files = manifest.repartition(max(1, manifest.count()), "file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64())]
            + [("payload_digest", pa.string()), ("record_type", pa.string())]
            + [("refers_to", pa.int64()), ("payload", pa.binary())]
        )
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    rows, held = [], 0
                    for raw in decode_records(stream):
                        rows.append(parse_record(raw))
                        held += len(raw)
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return files.mapInArrow(read, RECORDS)


def archive_round_trip(pages: DataFrame, **options) -> DataFrame:
    """Write ``pages`` to a new folder of the shared run area and read them back."""
    folder = run_folder(pages.sparkSession, "warc")
    write_archives(pages, folder, **options)
    return read_archives(pages.sparkSession, folder)
