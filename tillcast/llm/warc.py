"""Web archives compressed with Zstandard: one frame for each WARC record, and a dictionary in front.

An archive begins with a skippable frame that holds the dictionary its records were compressed with. Readers load it,
then decode frame by frame, so that memory is bounded by the largest record, and check every header and length.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.session import fresh_path

#: First bytes of the frame that holds the dictionary, and of any frame to skip (their last four bits vary).
DICTIONARY_FRAME, SKIPPED_FRAMES = 0x184D2A5D, 0x184D2A50
#: Size of a dictionary, and bytes of an archive's first records that it is made from.
DICTIONARY_BYTES, SAMPLE_BYTES = 32 << 10, 1 << 20
LEVEL = 3
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ, _BATCH = 1 << 16, 8 << 20
_END = b"\r\n\r\n"

RECORD = pa.schema([
    *[(c, pa.string()) for c in ("path", "record_id", "record_type", "url", "date", "payload_digest", "refers_to")],
    ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("problem", pa.string()),
])


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", revisit_bytes: int = 0) -> DataFrame:
    """Write every page as a WARC record, and return the archives: (path, n_records).

    Of pages with equal payloads of `revisit_bytes` or more, that with the largest id is written whole, as a response;
    the others become revisits that refer to it. A null payload is empty. Rows that repeat the largest id are all
    responses; rows without an id refer to the one that has one. A null address is left out. Every task writes an
    archive of its own in a new folder; those of a task that failed stay there, but are not among the returned ones.
    Other columns are not read.
    """
    spark = pages.sparkSession
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("sha1", F.sha1("payload"))
    # Written first, so that Spark knows its size when it chooses how to join.
    repeated = fresh_path(spark, "corpus", "repeated-payloads")
    long = rows.where(F.octet_length("payload") >= revisit_bytes)
    long.groupBy("sha1").agg(F.max("id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n").write.parquet(repeated)
    marked = rows.join(spark.read.parquet(repeated), "sha1", "left").select(
        record_uri("id").alias("record_id"), "url", "payload",
        F.when(F.col("response").isNotNull() & ~F.col("id").eqNullSafe(F.col("response")), record_uri("response")).alias("refers_to"),
    )
    return write_archives(marked, fresh_path(spark, "corpus", "archives"))


def record_uri(id_col: str) -> F.Column:
    return F.concat(F.lit("urn:page:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))


def page_id(uri: str) -> F.Column:
    """The id that `record_uri` was given."""
    return F.expr(f"try_cast(substring_index({uri}, ':', -1) as long)")


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write records (record_id, url, payload, refers_to), revisits where refers_to is set, to archives in `folder`."""
    spark = records.sparkSession
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    whole = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    written = records.select("record_id", "url", "payload", "refers_to").mapInArrow(lambda b: _write(b, whole, date), "path string, n_records long")
    written.write.parquet(f"{folder}/_written")
    return spark.read.parquet(f"{folder}/_written")


def archives_in(spark: SparkSession, folder: str) -> DataFrame:
    """The archives of a folder, those below it included: (path)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").option("recursiveFileLookup", "true")
    return files.load(folder).select("path")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the records of archives (path), one task for each.

    Returns (path, record_id, record_type, url, date, payload_digest, refers_to, payload_bytes, payload, problem). The
    digest is in base32, without the name of its method. A revisit has no payload, but its size where the record tells
    it. `problem` says what is wrong with a record (null: nothing): an unknown version, a missing or malformed header,
    a wrong length or digest, or a frame that cannot be decoded, after which the archive's rest is not read.
    """
    n = max(archives.count(), 1)
    schema = ", ".join(f"{f.name} {({pa.int64(): 'long', pa.binary(): 'binary'}).get(f.type, 'string')}" for f in RECORD)
    return archives.select("path").repartition(n).mapInArrow(_read, schema)


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def record_bytes(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A WARC record of a page's answer: a response, or a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {
        "WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        # White space and control characters would end a header or split it.
        "WARC-Target-URI": url and re.sub(r"[\s\x00-\x1f\x7f]", lambda c: "".join(f"%{b:02X}" for b in c[0].encode()), url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "WARC-Refers-To": refers_to and f"<{refers_to}>", "WARC-Profile": refers_to and PROFILE,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None and value != "")
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + _END


def train_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like `samples`; none if they are too few or have too little in common."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=LEVEL)
    except zstandard.ZstdError:
        return None


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    records = (record_bytes(*(v.as_py() for v in row), date) for batch in batches for row in zip(*batch.columns, strict=True))
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not first:
        return
    path, n = f"{folder}/{uuid.uuid4().hex}.warc.zst", 0
    filesystem, name = _filesystem(path)
    filesystem.create_dir(name.rsplit("/", 1)[0], recursive=True)
    with filesystem.open_output_stream(name, compression=None) as out:
        dictionary = train_dictionary(first)
        if dictionary:
            data = dictionary.as_bytes()
            out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(data).to_bytes(4, "little") + data)
            dictionary.precompute_compress(level=LEVEL)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
        for some in (first, records):
            for record in some:
                out.write(compressor.compress(record))
                n += 1
    yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})


def frames(source: BinaryIO) -> Iterator[bytes]:
    """The content of every frame, decoded with the dictionary of the leading one; ValueError where it cannot be decoded."""
    data, decompressor, leading = b"", zstandard.ZstdDecompressor(), True
    while True:
        while len(data) < 8 and (more := source.read(_READ)):
            data += more
        if not data:
            return
        magic, size = int.from_bytes(data[:4], "little"), int.from_bytes(data[4:8], "little")
        if magic & ~0xF == SKIPPED_FRAMES:
            parts, missing = [data], 8 + size - len(data)
            while missing > 0 and (more := source.read(max(missing, _READ))):
                parts.append(more)
                missing -= len(more)
            if missing > 0:
                raise ValueError("the archive ends inside a frame")
            data = b"".join(parts)
            if leading and magic == DICTIONARY_FRAME:
                body = data[8 : 8 + size]
                if body[:4] == zstandard.FRAME_HEADER:  # dictionaries may be compressed themselves
                    body = zstandard.ZstdDecompressor().decompressobj().decompress(body)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(body))
            data = data[8 + size :]
        else:
            frame, parts = decompressor.decompressobj(), []
            try:
                parts.append(frame.decompress(data))
                while not frame.eof:
                    if not (more := source.read(_READ)):
                        raise ValueError("the archive ends inside a frame")
                    parts.append(frame.decompress(more))
            except zstandard.ZstdError as error:
                raise ValueError(f"a frame cannot be decoded: {error}") from error
            data = frame.unused_data
            yield b"".join(parts)
        leading = False


def parse_record(record: bytes) -> dict:
    """The fields of a WARC record, and what is wrong with it (`problem`)."""
    head, _, rest = record.partition(_END)
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    named = [line.partition(":") for line in lines]
    header = {name.lower(): value.strip() for name, _, value in named}
    row = {
        "record_id": header.get("warc-record-id", "").strip("<>") or None, "record_type": header.get("warc-type"), "url": header.get("warc-target-uri"),
        "date": header.get("warc-date"), "payload_digest": header.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        "refers_to": header.get("warc-refers-to", "").strip("<>") or None,
    }
    missing = [name for name in ("warc-type", "warc-record-id", "warc-date", "content-length") if not header.get(name)]
    if version not in ("WARC/1.0", "WARC/1.1"):
        return row | {"problem": "unknown version"}
    if missing or not all(colon for _, colon, _ in named):
        return row | {"problem": f"missing header: {missing[0]}" if missing else "malformed header"}
    length = header["content-length"]
    if not length.isdecimal() or rest[int(length) :] != _END:
        return row | {"problem": "wrong length"}
    payload, size = rest[: int(length)], None
    if header.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(_END)
        told = re.search(rb"(?im)^content-length:[ \t]*(\d+)", http)
        size = int(told[1]) if told else None
    if row["record_type"] == "revisit":
        return row | {"payload_bytes": size}
    if size is not None and size != len(payload):
        return row | {"problem": "wrong length of the payload"}
    if row["payload_digest"] and header["warc-payload-digest"].startswith("sha1:"):
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != row["payload_digest"]:
            return row | {"problem": "wrong digest"}
    return row | {"payload": payload, "payload_bytes": len(payload)}


def _records(path: str) -> Iterator[dict]:
    filesystem, name = _filesystem(path)
    with filesystem.open_input_stream(name, compression=None) as source:
        try:
            for record in frames(source):
                yield {"path": path, **parse_record(record)}
        except ValueError as error:
            yield {"path": path, "problem": str(error)}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for batch in batches:
        for path in batch["path"].to_pylist():
            for row in _records(path):
                rows.append(row)
                size += 500 + len(row.get("payload") or b"")
                if size > _BATCH:
                    yield pa.RecordBatch.from_pylist(rows, RECORD)
                    rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD)
