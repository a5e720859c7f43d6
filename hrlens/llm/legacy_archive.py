"""Conversion of ARC web archives to WARC, and reading of the result.

An ARC file begins with a version block that names the fields of its record lines; versions 1 and 2 differ in them. Each record is such a
line and as many bytes as the line declares. WARC fields that ARC lacks are derived: the record id
from file and offset, the date from the digits of the time, the digest from the payload. Of equal
payloads one is stored, and the other records refer to it. Each record is a gzip member of its own, so tools can
seek to it in a file.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from io import BytesIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlens.session import materialize

#: Equal payloads from this size on are stored once.
SHARED_BYTES = 100
#: Records in one output file, and bytes of payload that a reading task hands on at a time.
FILE_RECORDS, BATCH_BYTES = 2000, 1 << 22

_RECORD_SCHEMA = "archive string, offset long, uri string, ip string, time string, media_type string, http_header binary, payload binary"
_WARC_SCHEMA = "record_id string, record_type string, refers_to string, uri string, date string, declared_digest string, http_header binary, payload binary"


def _opened(content: bytes) -> BytesIO | gzip.GzipFile:
    held = BytesIO(content)
    return gzip.GzipFile(fileobj=held) if content[:2] == b"\x1f\x8b" else held


def _http_parts(block: bytes) -> tuple[bytes | None, bytes]:
    """The HTTP header with its closing blank line, and the payload; a block without a header is all payload."""
    if not block.startswith(b"HTTP/"):
        return None, block
    end = min((at + len(gap) for gap in (b"\r\n\r\n", b"\n\n") if (at := block.find(gap)) >= 0), default=len(block))
    return block[:end], block[end:]


def arc_records(name: str, content: bytes) -> Iterator[tuple]:
    """The records of one ARC file, without its version block.

    Raises ValueError for a record line that does not have the declared fields, or a record cut short.
    """
    stream = _opened(content)
    offset, fields = 0, ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
    while line := stream.readline():
        if line == b"\n":
            offset += 1
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1 if offset else 4)
        if offset and len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"{name} has no record line at byte {offset}")
        size = int(values[-1])
        block = stream.read(size)
        if len(block) != size:
            raise ValueError(f"{name} ends inside the record at byte {offset}")
        if offset == 0:
            fields = block.decode("utf-8", "replace").split("\n")[1].split()
        else:
            record = dict(zip(fields, values))
            yield (name, offset, record["URL"], record["IP-address"], record["Archive-date"], record["Content-type"], *_http_parts(block))
        offset += len(line) + size


def warc_records(content: bytes) -> Iterator[tuple]:
    """The records of one WARC file."""
    stream = _opened(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline().strip()):
            key, _, value = line.decode().partition(": ")
            fields[key] = value
        header, payload = _http_parts(stream.read(int(fields["Content-Length"])))
        names = ("WARC-Record-ID", "WARC-Type", "WARC-Refers-To", "WARC-Target-URI", "WARC-Date", "WARC-Payload-Digest")
        yield (*map(fields.get, names), header, payload)


def _parsed(files: DataFrame, schema: str, read) -> DataFrame:
    names = [field.split()[0] for field in schema.split(", ")]
    types = [{"long": pa.int64(), "binary": pa.binary()}.get(field.split()[1], pa.string()) for field in schema.split(", ")]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for row in read(path.as_py(), content.as_py()):
                    rows.append(row)
                    held += len(row[-1])
                    if held > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return files.select("path", "content").mapInArrow(parse, schema)


def read_legacy_archives(files: DataFrame) -> DataFrame:
    """All records of ARC files given as rows of (path, content), as Spark's ``binaryFile`` source reads them."""
    return _parsed(files.where("content is not null and length(content) > 0"), _RECORD_SCHEMA, arc_records)


def _line(name: str, value: Column) -> Column:
    return F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")


def _moment(time: Column) -> Column:
    """The moment that an ARC date of 4 to 14 digits begins, as a WARC date.

    A missing or impossible date becomes the start of 1970, as WARC has no record without a date.
    """
    digits = F.coalesce(time, F.lit(""))
    whole = F.concat(digits, F.substr(F.lit("00000101000000"), F.length(digits) + 1))
    found = F.when(digits.rlike(r"^\d{4}(\d\d){0,5}\z"), F.try_to_timestamp(whole, F.lit("yyyyMMddHHmmss")))
    return F.coalesce(F.date_format(found, "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("1970-01-01T00:00:00Z"))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each record as a gzip member without its last byte, a zero that Spark's text writer adds as the line separator.

    A member ends with the high byte of its size. That is not zero from 16 MB on, so an empty member follows there.
    """
    for batch in batches:
        members = []
        for record in batch["record"]:
            member = gzip.compress(record.as_py(), compresslevel=6, mtime=0)
            members.append((member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])


def write_archives(records: DataFrame, folder: str, order: Column | None = None) -> None:
    """Writes ``records`` of ARC files as gzipped WARC files in a new ``folder``, one gzip member per record.

    Spark names the files ``part-*.txt``; their content is that of ``.warc.gz`` files.

    Of records with equal payloads of at least ``SHARED_BYTES`` bytes, the first by ``order`` (by default file and offset) keeps it as a
    response. The others become revisits that name that record and keep only their HTTP header.
    """
    order = F.struct("archive", "offset") if order is None else order
    digest = F.sha2(F.col("payload"), 256)
    name = F.md5(F.concat_ws(" ", "archive", "offset"))
    parts = [F.substring(name, at, size) for at, size in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    record_id = F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))
    named = records.select("*", digest.alias("digest"), record_id.alias("record_id"), order.alias("place"))
    large = named.where(F.length("payload") >= SHARED_BYTES)
    first = large.groupBy("digest").agg(F.min(F.struct("place", "record_id")).alias("first"), F.count("*").alias("n")).where("n > 1")
    joined = named.join(first.select("digest", F.col("first.record_id").alias("kept_id")), "digest", "left")
    again = F.col("kept_id").isNotNull() & (F.col("kept_id") != F.col("record_id"))
    block = F.concat(F.coalesce("http_header", F.lit(b"")), F.when(again, F.lit(b"")).otherwise(F.col("payload")))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(again, "revisit").when(F.col("http_header").isNull(), "resource").otherwise("response")),
        _line("WARC-Record-ID", F.col("record_id")),
        _line("WARC-Date", _moment(F.col("time"))),
        _line("WARC-Target-URI", F.col("uri")),
        _line("WARC-IP-Address", F.col("ip")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _line("WARC-Refers-To", F.when(again, F.col("kept_id"))),
        _line("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _line("Content-Type", F.when(F.col("http_header").isNull(), F.col("media_type")).otherwise("application/http; msgtype=response")),
        _line("Content-Length", F.length(block).cast("string")),
        F.lit("\r\n"),
    )
    record = F.concat(F.encode(head, "utf-8"), block, F.lit(b"\r\n\r\n"))
    members = joined.select(record.alias("record")).mapInArrow(_members, "member binary")
    writer = members.select(F.col("member").cast("string")).write.option("lineSep", "\0").option("compression", "none")
    writer.option("maxRecordsPerFile", FILE_RECORDS).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the WARC files in ``folder``; a revisit has an empty payload."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(folder)
    return _parsed(files, _WARC_SCHEMA, lambda _, content: warc_records(content))


def convert_archives(files: DataFrame, folder: str, key_field: str) -> DataFrame:
    """Converts ARC files, rows of (path, content), to WARC files in a new ``folder`` and reads these back.

    Gives (key, payload_bytes, payload_digest, record_type, refers_to) per record. ``key`` is the number in the field ``key_field`` of its
    HTTP header, NULL without one; of equal payloads the record of the smallest key keeps it. A revisit has the size and digest of the payload
    that it refers to, and the key of that record in ``refers_to``. Files without content give no records.
    """
    spark = files.sparkSession
    header = F.coalesce(F.decode("http_header", "utf-8"), F.lit(""))
    key = F.expr("try_cast(found as long)")
    keyed = lambda records: records.withColumn("found", F.regexp_extract(header, rf"\n{key_field}: (-?\d+)", 1)).withColumn("key", key)
    records = keyed(read_legacy_archives(files)).drop("found")
    write_archives(records, folder, order=F.struct(F.col("key").isNull(), "key", "archive", "offset"))
    found = keyed(read_archives(spark, folder)).select(
        "key",
        "record_id",
        "record_type",
        F.col("refers_to").alias("kept_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    found = materialize(found, "archive-records")
    used = found.where("kept_id is not null").select("kept_id").distinct()
    kept = found.select(F.col("record_id").alias("kept_id"), F.struct("key", "payload_bytes", "payload_digest").alias("kept"))
    return found.join(kept.join(used, "kept_id"), "kept_id", "left").select(
        "key",
        F.coalesce("kept.payload_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("kept.payload_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        F.col("kept.key").alias("refers_to"),
    )
