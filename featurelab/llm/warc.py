"""Deterministic sharded WARC archives.

Records are range-sorted by id, so the same table always gives the same files. Every
task writes its share to files under temporary names, starting a new one once the
compressed size reaches a limit. The manifest, one row per file, is written by Spark
only when all tasks have ended; then the files it lists get their final names. Files
of lost or repeated task attempts are in no manifest and are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.io import materialize
from featurelab.llm.common import free_name

_MANIFEST = "temporary string, file string, n_records bigint, n_bytes bigint"
_RECORDS = (
    "record_id string, target_uri string, record_type string, refers_to string, payload_bytes bigint, "
    "payload_digest string, payload binary"
)
_LINE = "\r\n"


def open_folder(location: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or plain path that every executor can reach."""
    if re.match(r"[a-z][a-z0-9+.-]*:", location):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", location))
    return fs.LocalFileSystem(), os.path.abspath(location)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC digest fields hold it after ``sha1:``."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _field(value: str) -> str:
    """A value without line breaks or control characters, percent-encoded where it has some."""
    return re.sub(r"[\x00-\x1f\x7f%]", lambda m: f"%{ord(m[0]):02X}", value)


def _unfield(value: str) -> str:
    return re.sub(r"%([0-9A-F]{2})", lambda m: chr(int(m[1], 16)), value)


def _urn(record_id: str) -> str:
    return f"<urn:record:{_field(record_id)}>"


def warc_record(record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One record, headers and digests made from its content; a revisit leaves the payload out.

    A revisit keeps the HTTP header, whose Content-Length is that of the full payload.
    """
    http = _LINE.join(
        ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}", "", ""]
    ).encode()
    block = http if refers_to is not None else http + payload
    header = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to is not None else 'response'}",
        f"WARC-Record-ID: {_urn(record_id)}",
        f"WARC-Date: {date}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        f"WARC-Block-Digest: sha1:{payload_digest(block)}",
    ]
    if uri is not None:
        header.append(f"WARC-Target-URI: {_field(uri)}")
    if refers_to is not None:
        header.append(f"WARC-Refers-To: {_urn(refers_to)}")
        header.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    header += [f"Content-Length: {len(block)}", "", ""]
    return _LINE.join(header).encode("utf-8", "replace") + block + (_LINE * 2).encode()


def _member(record: bytes, level: int) -> bytes:
    """A gzip member without time or name, so that equal records give equal bytes."""
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


@dataclass(frozen=True)
class WarcWriter:
    """Writes sorted rows (id, uri, payload, refers_to) of one task into archive files."""

    folder: str
    date: str
    roll_bytes: int
    level: int

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_folder(self.folder)
        attempt, out, first, temporary, records, size, done = uuid.uuid4().hex, None, "", "", 0, 0, []

        def close() -> None:
            out.close()
            # Named after the first record's place in the global order, known from its task.
            done.append((temporary, f"{first}.warc.gz", records, size))

        for batch in batches:
            for part, record_id, uri, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is not None and size >= self.roll_bytes:
                    close()
                    out = None
                if out is None:
                    first, records, size = f"part-{part:06d}-{len(done):05d}", 0, 0
                    temporary = f"_temporary/{first}-{attempt}"
                    out = store.open_output_stream(f"{folder}/{temporary}", compression=None)
                data = _member(warc_record(record_id, uri, self.date, payload, refers_to), self.level)
                out.write(data)
                records, size = records + 1, size + len(data)
        if out is not None:
            close()
        yield _batch(done, ["temporary", "file", "n_records", "n_bytes"], ["string", "string", "int64", "int64"])


def _batch(rows: list[tuple], names: list[str], kinds: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.record_batch([pa.array(c, pa.type_for_alias(k)) for c, k in zip(columns, kinds)], names=names)


def _publish(folder: str):
    """Give the listed files their final names; a second attempt finds them in place."""

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for temporary, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if store.get_file_info(f"{path}/{temporary}").type == fs.FileType.File:
                    store.move(f"{path}/{temporary}", f"{path}/{name}")
            yield batch

    return move


def with_revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``records`` (``record_id``, ``payload``, ...) with ``refers_to``.

    Of records with equal payloads of at least ``least_bytes``, the one with the
    largest ``record_id`` keeps its payload (``refers_to`` is NULL), as do repeated
    rows of it; the others refer to it. A NULL id counts as smallest. A column
    ``refers_to`` of ``records`` is replaced.
    """
    digest = F.concat_ws(":", F.length("payload").cast("string"), F.sha1("payload"))
    records = records.drop("refers_to")
    key = free_name(records, "_digest")
    marked = records.select("record_id", "payload", digest.alias("_digest"))
    # Written out first: Spark can then split a payload that very many records share.
    latest = materialize(
        marked.where(F.length("payload") >= least_bytes).groupBy("_digest").agg(F.max("record_id").alias("_latest")),
        "payloads",
    )
    narrow = marked.select("record_id", "_digest").distinct()
    revisits = materialize(
        narrow.join(latest, "_digest")
        .where(~F.col("record_id").eqNullSafe(F.col("_latest")))
        .select(F.col("record_id").alias("_id"), F.col("_digest").alias("_of"), F.col("_latest").alias("refers_to")),
        "revisits",
    )
    whole = records.withColumn(key, digest)
    same = whole["record_id"].eqNullSafe(revisits["_id"]) & (whole[key] == revisits["_of"])
    # Columns are dropped by table: the records may have some of the same names.
    return whole.join(revisits, same, "left").drop(revisits["_id"], revisits["_of"], whole[key])


def write_warc(
    records: DataFrame,
    folder: str,
    date: str = "2000-01-01T00:00:00Z",
    roll_bytes: int = 1 << 30,
    level: int = 6,
    partitions: int | None = None,
) -> DataFrame:
    """Write ``records`` as archives in the new ``folder`` and return their manifest.

    ``records`` holds ``record_id``, ``target_uri``, ``payload`` and ``refers_to`` (see
    ``with_revisits``); NULL payloads are empty. Files start a new one at
    ``roll_bytes`` of compressed data. Any order of the input rows gives the same
    files for the same ``partitions``. The manifest is kept in ``folder/_manifest``.
    """
    spark = records.sparkSession
    store, path = open_folder(folder)
    store.create_dir(f"{path}/_temporary", recursive=True)
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = records.select(
        "record_id",
        F.col("target_uri").cast("string").alias("uri"),
        F.coalesce("payload", F.lit(b"")).alias("payload"),
        "refers_to",
    )
    sorted_rows = rows.repartitionByRange(count, "record_id", F.length("payload"), "uri").sortWithinPartitions(
        "record_id", F.length("payload"), "uri"
    )
    numbered = sorted_rows.select(
        F.spark_partition_id().alias("part"),
        F.coalesce(F.col("record_id").cast("string"), F.lit("")).alias("record_id"),
        "uri",
        "payload",
        F.col("refers_to").cast("string").alias("refers_to"),
    )
    manifest = f"{folder.rstrip('/')}/_manifest"
    numbered.mapInArrow(WarcWriter(folder, date, roll_bytes, level), _MANIFEST).write.parquet(f"{manifest}/written")
    written = spark.read.parquet(f"{manifest}/written")
    written.mapInArrow(_publish(folder), _MANIFEST).select("file", "n_records", "n_bytes").write.parquet(
        f"{manifest}/published"
    )
    return spark.read.parquet(f"{manifest}/published")


def _read_exactly(stream, size: int) -> bytes:
    data = stream.read(size)
    if len(data) != size:
        raise ValueError("archive ends inside a record")
    return data


def _header(stream) -> dict[str, str]:
    fields = {}
    while line := stream.readline().decode("utf-8", "replace").rstrip("\r\n"):
        name, _, value = line.partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_records(source) -> Iterator[tuple]:
    """(id, uri, type, refers_to, payload size, payload digest, payload) of every record in one file."""
    urn = lambda value: _unfield(value[len("<urn:record:") : -1]) if value else None
    stream = gzip.GzipFile(fileobj=source)
    while stream.readline():
        fields = _header(stream)
        block = _read_exactly(stream, int(fields["content-length"]))
        _read_exactly(stream, 4)
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        if fields["warc-type"] == "response" and (len(payload), payload_digest(payload)) != (size, digest):
            raise ValueError(f"payload of {fields['warc-record-id']} does not match its headers")
        uri = fields.get("warc-target-uri")
        yield (
            urn(fields["warc-record-id"]), None if uri is None else _unfield(uri), fields["warc-type"],
            urn(fields.get("warc-refers-to")), size, digest, payload,
        )


def read_warc(spark: SparkSession, folder: str, partitions: int | None = None) -> DataFrame:
    """All records of the archives that the manifest of ``folder`` lists, one file per task at a time.

    Payloads are checked against their digests. A revisit has an empty ``payload``,
    while its size and digest are those of the full one.
    """
    names = ["record_id", "target_uri", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    kinds = ["string", "string", "string", "string", "int64", "string", "binary"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as source:
                    rows, size = [], 0
                    for row in read_records(source):
                        rows.append(row)
                        size += len(row[-1])
                        if size > 8 << 20 or len(rows) >= 1000:
                            yield _batch(rows, names, kinds)
                            rows, size = [], 0
                    yield _batch(rows, names, kinds)

    files = spark.read.parquet(f"{folder.rstrip('/')}/_manifest/published").select("file")
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(count).mapInArrow(read, _RECORDS)
