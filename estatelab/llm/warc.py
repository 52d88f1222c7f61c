"""Web pages as WARC archives: a deterministic sharded writer and a reader.

Pages are sorted by id and dealt into shards of equal id ranges, whose bounds come from a
keyed sample, so the same pages always give the same files.  A shard starts a new file
when the current one reaches its size.  A file is written under a temporary name and
renamed when whole; a manifest, written last, names the files that count.  So a task that
runs twice, or a writer that dies, leaves nothing that a reader would take for data.

Of pages with equal payloads the one with the largest id is stored, the others refer to it.
The folder must be reachable from every executor under one path, as a mounted or a remote
file system that pyarrow can open.
"""

from __future__ import annotations

import base64
import hashlib
import math
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelab.llm.folders import full_address, open_folder
from estatelab.session import output_root, ship_package

FILE_BYTES = 64 << 20        # compressed size after which a new file starts
SHARD_ROWS = 20_000
SAMPLE_PER_SHARD = 100
LEAST_REVISIT_BYTES = 0      # smaller payloads are always stored
LEVEL = 4
# The date of capture isn't in the pages, and the time of writing would change the files.
DATE = "1970-01-01T00:00:00Z"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page: int | None, digest: str, copy: int) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}/{digest}/{copy}')}>"


def build_record(page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, copy: int = 0) -> bytes:
    """One record with its headers; a revisit has no payload but names the page that has it."""
    kind = "response" if refers_to is None else "revisit"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    target = "".join(c for c in url or "" if c >= " ")
    headers = [("WARC-Type", kind), ("WARC-Record-ID", record_id(page, digest, copy)), ("WARC-Date", DATE), ("WARC-Target-URI", target),
               ("WARC-Page-ID", "" if page is None else str(page)), ("WARC-Payload-Digest", f"sha1:{digest}"),
               ("WARC-Block-Digest", f"sha1:{payload_digest(block)}")]
    if refers_to is not None:
        headers += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"), ("WARC-Refers-To", record_id(refers_to, digest, 0)),
                    ("WARC-Refers-To-Page-ID", str(refers_to))]
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + b"\r\n" + block + b"\r\n\r\n"


def _gzip(record: bytes) -> bytes:
    """A gzip member of its own for each record, so that readers can start at any."""
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a compressed archive, read piece by piece."""
    unpacker, plain, rest = zlib.decompressobj(31), bytearray(), b""
    while rest or (rest := stream.read(1 << 20)):
        plain += unpacker.decompress(rest)
        rest = unpacker.unused_data
        if unpacker.eof:
            head, _, body = bytes(plain).partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, body[:int(headers["Content-Length"])]
            unpacker, plain = zlib.decompressobj(31), bytearray()
    if plain:
        raise ValueError("the archive ends inside a record")


def _bounds(ids: DataFrame, shards: int, count: int) -> list[int]:
    """Ids that cut the pages into shards, from a sample chosen by a hash of the id."""
    wanted = shards * SAMPLE_PER_SHARD
    picked = ids.where(F.pmod(F.xxhash64("id"), F.lit(max(1, count // wanted))) == 0).orderBy(F.xxhash64("id"), "id").limit(2 * wanted)
    sample = sorted(r["id"] for r in picked.collect())
    return sorted({sample[k * len(sample) // shards] for k in range(1, shards)}) if sample else []


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html") -> DataFrame:
    """Write every page and return the manifest: file name, records and bytes.

    A null payload is empty, a null url is an empty target.  Pages without an id come first
    and never stand for others.  Rows that share id and payload are one record each, numbered.
    An empty table gives an empty manifest.
    """
    spark = pages.sparkSession
    ship_package(spark)
    html = F.coalesce(F.col(payload_column).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"), html.alias("html"))
    keys = rows.select("id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size")).where("id is not null")
    stored = keys.where(F.col("size") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(F.max("id").alias("stored"), F.count("*").alias("n")).where("n > 1")
    # Which page a revisit refers to travels as a row of its own and meets the page in sorted order.
    links = keys.join(stored, "digest").where("id <> stored").select("id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"),
                                                                     "digest", "stored").distinct()
    count = rows.count()
    shards = max(1, math.ceil(count / SHARD_ROWS))
    bounds = _bounds(rows.select("id").where("id is not null"), shards, count)
    both = rows.select("id", "url", "html", F.sha1("html").alias("digest"), F.lit(None).cast("long").alias("stored")).unionAll(links)
    shard = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<long>"), lambda b: b <= F.coalesce(F.col("id"), F.lit(-1 << 63))))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = open_folder(address)
        stream, current, part, name, records, size, link, last, copy = None, None, 0, "", 0, 0, None, None, 0
        done = []

        def close() -> None:
            stream.close()
            system.move(f"{top}/{name}.{token}", f"{top}/{name}")
            done.append({"file": name, "records": records, "bytes": size})

        for batch in batches:
            for at in range(batch.num_rows):
                row = {c: batch.column(c)[at].as_py() for c in batch.schema.names}
                key = (row["id"], row["digest"])
                if row["html"] is None:
                    link = (key, row["stored"])
                    continue
                copy = copy + 1 if last == key else 0
                last = key
                if stream is None or current != row["shard"] or size >= file_bytes:
                    if stream is not None:
                        close()
                    part = part + 1 if current == row["shard"] else 0
                    current, token, records, size = row["shard"], uuid.uuid4().hex, 0, 0
                    name = f"pages-{current:06d}-{part:04d}.warc.gz"
                    stream = system.open_output_stream(f"{top}/{name}.{token}", compression=None)
                payload = row["html"].encode()
                refers_to = link[1] if link and link[0] == key else None
                packed = _gzip(build_record(row["id"], row["url"], payload, payload_digest(payload), refers_to, copy))
                stream.write(packed)
                records, size = records + 1, size + len(packed)
        if stream is not None:
            close()
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=pa.schema([("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    address = full_address(spark, folder)
    system, top = open_folder(address)
    system.create_dir(top, recursive=True)
    sorted_rows = (both.withColumn("shard", shard).repartitionById(shards, "shard")
                   .sortWithinPartitions("shard", "id", "digest", F.col("html").isNotNull(), "url"))
    sorted_rows.mapInArrow(write, "file string, records long, bytes long").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the files that the manifest names, with digests made anew.

    Returns id, url, payload (null for a revisit), payload_bytes and payload_digest of the full
    payload, record_type and refers_to.  A record whose digest doesn't fit its block is an error.
    """
    ship_package(spark)
    address = full_address(spark, folder)
    schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("payload", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = open_folder(address)
        for name in (n for batch in batches for n in batch.column("file").to_pylist()):
            rows, size = [], 0
            with system.open_input_stream(f"{top}/{name}", compression=None) as stream:
                for headers, block in read_records(stream):
                    if headers["WARC-Block-Digest"] != f"sha1:{payload_digest(block)}":
                        raise ValueError(f"{name}: {headers['WARC-Record-ID']} is damaged")
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    stored = headers["WARC-Type"] == "response"
                    rows.append({"id": int(headers["WARC-Page-ID"]) if headers["WARC-Page-ID"] else None, "url": headers["WARC-Target-URI"],
                                 "payload": payload.decode() if stored else None, "payload_bytes": length,
                                 "payload_digest": payload_digest(payload) if stored else headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 "record_type": headers["WARC-Type"], "refers_to": None if stored else int(headers["WARC-Refers-To-Page-ID"])})
                    size += len(block)
                    if size >= 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    files = spark.read.parquet(f"{folder}/manifest").select("file")
    return files.repartitionByRange(max(1, files.count()), "file").mapInArrow(
        read, "id long, url string, payload string, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages in a new folder and report what the archives hold for each."""
    folder = f"{output_root(spark)}/warc-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), folder)
    return read_archives(spark, folder).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
