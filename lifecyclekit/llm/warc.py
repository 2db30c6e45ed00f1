"""Sharded WARC archives: a deterministic writer and a reader.

Records are sorted by id and cut into ranges, one for each shard. A shard
writes gzip members to a file until its compressed size is reached, then goes
on in the next. Headers and digests are made anew from the payload. A file
gets its final name only when it is complete, and readers follow the manifest,
which Spark commits last; what a lost executor left behind is never read.
Equal rows and settings give equal files.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifecyclekit.sources.storage import store_in_shared_dir

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "shard int, file string, records long, bytes long, sha1 string"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload string")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def one_line(text: str) -> str:
    """Text that can't end a header line."""
    return "".join(c if c not in "\r\n" else f"%{ord(c):02X}" for c in text)


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; with ``refers_to`` a revisit, which holds the HTTP headers alone."""
    digest = sha1_base32(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {record_id(page_id, digest)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {one_line(url)}")
    if page_id is not None:
        head.append(f"Page-ID: {page_id}")
    if refers_to is not None:
        head += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_id(refers_to, digest)}",
                 f"Refers-To-Page-ID: {refers_to}"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", f"WARC-Block-Digest: sha1:{sha1_base32(block)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    """A gzip member without a time stamp, so that equal records give equal bytes."""
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


class RollingFiles:
    """Writes one shard's members to files of about ``limit`` bytes."""

    def __init__(self, folder: str, shard: int, limit: int):
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.limit, self.out, self.done = shard, limit, None, []

    def add(self, member: bytes) -> None:
        if self.out is None:
            self.hash, self.records, self.bytes = hashlib.sha1(), 0, 0
            self.temporary = f"{self.folder}/_writing-{uuid.uuid4().hex}"
            self.out = self.store.open_output_stream(self.temporary, compression=None)
        self.out.write(member)
        self.hash.update(member)
        self.records += 1
        self.bytes += len(member)
        if self.bytes >= self.limit:
            self.roll()

    def roll(self) -> None:
        if self.out is not None:
            self.out.close()
            name = f"part-{self.shard:05d}-{len(self.done):05d}.warc.gz"
            self.store.move(self.temporary, f"{self.folder}/{name}")
            self.done.append((self.shard, name, self.records, self.bytes, self.hash.hexdigest()))
            self.out = None


def _range_starts(pages: DataFrame, shard_bytes: int, per_shard: int = 50) -> list[int]:
    """Ids that cut the rows into ranges of about ``shard_bytes`` payload each.

    They come from a sample chosen by the ids' hashes, about ``per_shard`` for
    each shard, so equal tables are cut alike. Every row is written, the
    sample only places the cuts.
    """
    rows, size = pages.agg(F.count("page_id"), F.sum(F.length("payload"))).first()
    shards = -(-(size or 0) // shard_bytes)
    step = max(1, rows // max(1, shards * per_shard))
    sample = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(step)) == 0).select("page_id").distinct()
    found = np.sort(np.array([r[0] for r in sample.collect() if r[0] is not None], "int64"))
    return np.unique(found[np.arange(1, shards) * len(found) // shards]).tolist() if len(found) else []


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
                   shard_bytes: int = 32 << 20, roll_bytes: int = 16 << 20, least_revisit_bytes: int = 0,
                   date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Writes a record per row to ``folder``, a new URI all executors reach, and returns the manifest.

    A shard holds about ``shard_bytes`` of payload, a file about ``roll_bytes``
    compressed. Of rows with equal payloads of ``least_revisit_bytes`` or more, the one
    with the largest id is written in full and the others refer to it. A
    missing payload is empty. Rows without an id stand first and are always
    written in full, as are rows that repeat the largest id. Other columns are
    ignored; an empty table gives a manifest without rows.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"),
                        F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8").alias("payload"))
    keyed = rows.withColumn("digest", F.sha1("payload"))
    # Stored first, so that Spark knows its size and need not shuffle the payloads if it is small.
    repeated = store_in_shared_dir(
        keyed.where(F.length("payload") >= least_revisit_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("last_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1").select("digest", "last_id"), "repeated-payloads")
    starts = _range_starts(rows, shard_bytes)

    @F.pandas_udf("int")
    def shard_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, ids, side="right"))

    placed = (
        keyed.join(repeated, "digest", "left")
        .withColumn("refers_to", F.when(F.col("page_id") < F.col("last_id"), F.col("last_id")))
        .withColumn("shard", shard_of(F.coalesce("page_id", F.lit(-2**63))))
        .select("shard", "page_id", "url", "payload", "refers_to")
        .repartitionById(len(starts) + 1, F.col("shard"))
        .sortWithinPartitions("page_id", "url", "payload")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = None
        for batch in batches:
            columns = [batch.column(name) for name in ("page_id", "url", "payload", "refers_to")]
            for i in range(batch.num_rows):
                if files is None:
                    files = RollingFiles(folder, batch.column("shard")[i].as_py(), roll_bytes)
                files.add(gzip_member(warc_record(*(c[i].as_py() for c in columns), date)))
        if files is not None:
            files.roll()
            yield pa.RecordBatch.from_pandas(pd.DataFrame(
                files.done, columns=["shard", "file", "records", "bytes", "sha1"]).astype({"shard": "int32"}))

    fs_make(spark, folder)
    placed.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def fs_make(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(path)


def members(stream) -> Iterator[bytes]:
    """The unpacked gzip members of a stream, one at a time."""
    unpack, parts, data = zlib.decompressobj(31), [], stream.read(1 << 20)
    while data:
        parts.append(unpack.decompress(data))
        data = unpack.unused_data
        if unpack.eof:
            yield b"".join(parts)
            unpack, parts = zlib.decompressobj(31), []
        data = data or stream.read(1 << 20)
    if parts:
        raise ValueError("the archive ends inside a record")


def parse_record(record: bytes) -> dict:
    """Headers and payload of a record; raises if it doesn't match its digests."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(headers["Content-Length"])]
    if headers["WARC-Block-Digest"] != f"sha1:{sha1_base32(block)}":
        raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    whole = headers["WARC-Type"] == "response"
    if whole and digest != sha1_base32(payload):
        raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
    number = lambda name: int(headers[name]) if name in headers else None
    return {
        "page_id": number("Page-ID"), "url": headers.get("WARC-Target-URI"),
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload_digest": digest,
        "record_type": headers["WARC-Type"], "refers_to": number("Refers-To-Page-ID"),
        "payload": payload.decode() if whole else None,
    }


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives that the manifest in ``folder`` lists.

    ``payload`` is null for revisits, and for all records if ``payloads`` is off.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                found, size = [], 0
                with store.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    for record in map(parse_record, members(stream)):
                        found.append(record if payloads else record | {"payload": None})
                        size += record["payload_bytes"] if payloads else 200
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(found, schema)
                            found, size = [], 0
                yield pa.RecordBatch.from_pylist(found, schema)

    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(1, files.count()), "file").mapInArrow(read, RECORDS)
