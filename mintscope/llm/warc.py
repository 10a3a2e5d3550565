"""Web archives: pages written to sharded, compressed WARC files and read back.

Records are dealt to key ranges and sorted, so the same pages give the same files.
Each task writes files under names of its own, and begins a new one when the
compressed size reaches the limit. Only when all tasks are done are the files
that count renamed and listed in a manifest; readers follow the manifest, so what
a lost or repeated task has left behind is never read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from bisect import bisect_right
from collections import Counter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mintscope.llm.gathering import map_batches, store, table
from mintscope.session import storage_root

FILE_BYTES = 64 << 20
SHARD_BYTES = 256 << 20
BOUND_SAMPLE = 10_000
DATE = "2024-01-01T00:00:00Z"
_READ = 1 << 20


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(row: dict, date: str) -> bytes:
    """One WARC record. Its headers follow from the page alone."""
    payload = row["payload"]
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"] or f"urn:page:{row['page_id']}")
    again = row["refers_to"] is not None
    block = http if again else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if again else 'response'}", f"WARC-Target-URI: {target}",
             f"WARC-Date: {date}", f"WARC-Record-ID: <urn:page:{row['page_id']}>",
             f"WARC-Payload-Digest: sha1:{_digest(payload)}", f"WARC-Block-Digest: sha1:{_digest(block)}"]
    if again:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{row['refers_to']}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def mark_revisits(pages: DataFrame, least: int = 0) -> DataFrame:
    """The rows that ``write_archive`` takes: every page with its ``payload``, and a
    note with ``refers_to`` for each one that repeats another.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    largest ``page_id`` is stored whole and the others refer to it. Rows that
    repeat a ``page_id`` with the same payload are all stored whole. Repeats are
    found by digest alone, so payloads move only once, when they are written.
    """
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                         F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("same", F.unhex(F.sha2("payload", 256)))
    named = pages.where((F.length("payload") >= least) & F.col("page_id").isNotNull()).select("page_id", "same")
    last = named.groupBy("same").agg(F.max("page_id").alias("refers_to"))
    notes = named.join(last, "same").where("refers_to <> page_id").distinct()
    return pages.withColumn("refers_to", F.lit(None).cast("long")).unionByName(notes, allowMissingColumns=True)


def write_archive(records: DataFrame, folder: str, file_bytes: int = FILE_BYTES, date: str = DATE) -> DataFrame:
    """Write ``records`` (as from ``mark_revisits``) under ``folder``, which all
    executors share, and return the manifest: ``shard``, ``name``, ``records``,
    ``bytes`` and ``sha256`` of every file. ``folder`` must be new."""
    spark = records.sparkSession
    pages = records.where("payload is not null")
    rows, size = pages.agg(F.count("*"), F.sum(F.length("payload") + 500)).first()
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(size or 0) // SHARD_BYTES))
    # About BOUND_SAMPLE ids, chosen by their hash, tell where to cut.
    drawn = sorted(r[0] for r in pages.where(
        F.col("page_id").isNotNull() & (F.pmod(F.xxhash64("page_id"), F.lit(max(rows // BOUND_SAMPLE, 1))) == 0))
        .select("page_id").collect())
    bounds = sorted({drawn[len(drawn) * i // shards] for i in range(1, shards)}) if drawn else []

    def deal(batches):
        for batch in batches:
            shard = [bisect_right(bounds, k) if k is not None else 0 for k in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard, pa.int32())],
                                             [*batch.schema.names, "shard"])

    def write(batches):
        store_, base = fs.FileSystem.from_uri(folder)
        store_.create_dir(base)
        attempt, out, done, number = uuid.uuid4().hex, None, [], Counter()

        def close():
            out[0].close()
            done.append((out[1], out[2], f"part-{out[1]:05d}-{number[out[1]]:05d}.warc.gz", *out[3:5], out[5].hexdigest()))
            number[out[1]] += 1

        page, notes = None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["page_id"] != page:
                    page, notes = row["page_id"], {}
                if row["payload"] is None:  # notes stand before their page
                    notes[row["same"]] = row["refers_to"]
                    continue
                row["refers_to"] = notes.get(row["same"])
                if out and (out[1] != row["shard"] or out[4] >= file_bytes):
                    close()
                    out = None
                if out is None:
                    name = f"{row['shard']:05d}-{number[row['shard']]:05d}-{attempt}.tmp"
                    out = [store_.open_output_stream(f"{base}/{name}", compression=None), row["shard"], name, 0, 0,
                           hashlib.sha256()]
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                data = packer.compress(_record(row, date)) + packer.flush()
                out[0].write(data)
                out[5].update(data)
                out[3] += 1
                out[4] += len(data)
        if out:
            close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([d[k] for d in done], t) for k, t in enumerate(
                (pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()))],
            ["shard", "temporary", "name", "records", "bytes", "sha256"])

    def rename(batches):
        store_, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for old, new in zip(batch.column("temporary").to_pylist(), batch.column("name").to_pylist()):
                # A repeated task finds its work done.
                if store_.get_file_info(f"{base}/{old}").type != fs.FileType.NotFound:
                    store_.move(f"{base}/{old}", f"{base}/{new}")
            yield batch.drop_columns(["temporary"])

    dealt = map_batches(records, deal, "page_id long, url string, payload binary, same binary, refers_to long, shard int")
    written = store(map_batches(
        dealt.repartition(shards, "shard").sortWithinPartitions(
            "shard", "page_id", F.col("payload").isNotNull(), "url", "payload"), write,
        "shard int, temporary string, name string, records long, bytes long, sha256 string"))
    map_batches(written, rename, "shard int, name string, records long, bytes long, sha256 string").write.parquet(
        f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def _members(stream):
    """Unpacked records of a file of gzip members, one at a time."""
    data, unpacker, parts = stream.read(_READ), zlib.decompressobj(31), []
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
        data = data or stream.read(_READ)
    if parts:
        raise ValueError("an archive ends within a record")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all files in the manifest of ``folder``: ``page_id``, ``url``,
    ``record_type``, ``payload`` (null for revisits), ``payload_bytes``,
    ``payload_digest`` and ``refers_to``. Payloads that do not match their digest
    raise an error."""
    def read(batches):
        store_, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store_.open_input_stream(f"{base}/{name}", compression=None) as stream:
                    held, size = [], 0
                    for record in _members(stream):
                        held.append(_parse(record))
                        size += len(record)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(held, schema=_READ_SCHEMA)
                            held, size = [], 0
                    if held:
                        yield pa.RecordBatch.from_pylist(held, schema=_READ_SCHEMA)

    files = spark.read.parquet(f"{folder}/manifest").select("name")
    return map_batches(files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "name"), read,
                       "page_id long, url string, record_type string, payload binary, payload_bytes long, "
                       "payload_digest string, refers_to long")


_READ_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                          ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                          ("refers_to", pa.int64())])


def _page(name: str | None) -> int | None:
    """The page that a record id names."""
    key = name.strip("<>").rpartition(":")[2] if name else "None"
    return None if key == "None" else int(key)


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != length or _digest(payload) != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": kind,
            "payload": payload if kind == "response" else None, "payload_bytes": length, "payload_digest": digest,
            "refers_to": _page(fields.get("WARC-Refers-To"))}


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archive every row of ``pages`` in a new folder of the shared storage and
    return what its records say when read back."""
    folder = f"{storage_root(spark)}/mintscope/archives/{uuid.uuid4().hex}"
    write_archive(mark_revisits(table(spark, root, "pages")), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
