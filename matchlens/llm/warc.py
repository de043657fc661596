"""Web archives: write pages as WARC files, normalise them, read them back.

Archives are first written as crawlers often leave them: one gzip stream over a
whole file, in which no record can be reached without inflating all before it.
The normaliser inflates each file once as a stream, rewrites every record as a
gzip member of its own and writes an index of their offsets beside it.

Pages with equal payloads are stored once: the record of the largest page id is
the response, the others revisit it. Files are written by Spark's own writer, so
tasks can be repeated and any file system that Spark knows will do.

NULL html is an empty payload and a NULL url an empty address. A page without an
id is stored and read back without one. Rows that repeat both id and payload are
all responses.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.workspace import materialize, new_folder

#: Smallest payload that is stored once for all its copies.
MIN_REVISIT_BYTES = 0
RECORDS_PER_FILE = 5_000
_END = "\r\n\r\n"
_CHUNK = 1 << 18
_EMPTY_MEMBER = zlib.compress(b"", wbits=31)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base 32: each 5 hex digits are 4 digits to base 32, renamed to its alphabet."""
    digits = [F.lpad(F.conv(F.substring(F.sha1(payload), 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _with_payload(pages: DataFrame) -> DataFrame:
    payload = F.coalesce("html", F.lit(""))
    return pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"), payload.alias("html")).select(
        "*", base32_sha1(F.col("html")).alias("digest"), F.octet_length("html").cast("long").alias("n_bytes"))


def revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``(page_id, digest, refers_to)`` of the pages whose payload a page with a larger id has too."""
    digests = _with_payload(pages).where(F.col("n_bytes") >= min_bytes).select("page_id", "digest")
    largest = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return digests.join(largest, "digest").where("NOT page_id <=> refers_to AND refers_to IS NOT NULL").distinct()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per page into gzip files, each a single stream."""
    seen = materialize(revisits(pages, min_bytes), "revisits").withColumnRenamed("page_id", "seen_id").withColumnRenamed("digest", "seen_digest")
    rows = _with_payload(pages)
    rows = rows.join(seen, rows["page_id"].eqNullSafe(seen["seen_id"]) & (rows["digest"] == seen["seen_digest"]), "left")
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("none")), F.lit(">"))
    is_revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "), F.col("n_bytes"), F.lit(_END))
    block = F.concat(http, F.when(is_revisit, "").otherwise(F.col("html")))
    record = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(is_revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")), F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(is_revisit, F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "), name(F.col("refers_to")))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block"), F.lit(_END), F.col("block")),
    )
    # The line separator of the text writer is what ends a record.
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", _END).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def inflate(content: bytes) -> Iterator[bytes]:
    """Inflate a gzip file of one or many members as a stream."""
    stream = zlib.decompressobj(wbits=31)
    for at in range(0, len(content), _CHUNK):
        chunk = content[at : at + _CHUNK]
        while chunk:
            if stream.eof:
                stream = zlib.decompressobj(wbits=31)
            yield stream.decompress(chunk)
            chunk = stream.unused_data


def records(stream: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """``(header, block, whole record)`` of each record of an inflated stream."""
    end, buffer = _END.encode(), bytearray()
    head, size = -1, 0
    for chunk in stream:
        buffer += chunk
        at = 0
        while True:
            if head < 0:
                if (head := buffer.find(end, at)) < 0:
                    break
                lines = buffer[at:head].decode("utf-8").split("\r\n")
                header = dict(x.split(": ", 1) for x in lines[1:])
                head, size = head - at + len(end), int(header["Content-Length"])
            if len(buffer) < at + head + size + len(end):
                break
            stop = at + head + size
            yield header, bytes(buffer[at + head : stop]), bytes(buffer[at : stop + len(end)])
            at, head = stop + len(end), -1
        del buffer[:at]


def normalised(content: bytes) -> tuple[bytes, bytes]:
    """An archive with a gzip member per record, and its index: one JSON line per record, gzipped."""
    out, index = bytearray(), []
    for header, _, record in records(inflate(content)):
        member = zlib.compress(record, 6, wbits=31)
        index.append(json.dumps({"record": header["WARC-Record-ID"], "type": header["WARC-Type"], "offset": len(out), "length": len(member)}))
        out += member
    return bytes(out), zlib.compress("".join(x + "\n" for x in index).encode(), wbits=31)


def _row_of(members: bytes) -> bytes:
    """File content without its last byte, which the text writer adds as its separator.

    A gzip member ends in the top byte of its length, 0 below 16 MB; after a larger one an empty member follows.
    """
    return (members if members.endswith(b"\0") else members + _EMPTY_MEMBER)[:-1]


def _normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            archive, index = normalised(content.as_py())
            name = path.rsplit("/", 1)[-1].split(".")[0]
            yield pa.RecordBatch.from_pydict({"archive": [name, name], "part": ["warc", "index"], "value": [_row_of(archive), _row_of(index)]})


def normalise_archives(spark: SparkSession, folder: str, out: str) -> None:
    """Rewrite all archives of a folder; each gets ``archive=NAME/part=warc`` and ``archive=NAME/part=index`` in ``out``."""
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    rewritten = files.mapInArrow(_normalise, "archive string, part string, value binary")
    rewritten.withColumn("value", F.col("value").cast("string")).write.partitionBy("archive", "part").option("lineSep", "\0").text(out)


def read_record(archive: bytes, offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """Header and block of one record, found by its entry in the index."""
    header, block, _ = next(records(inflate(archive[offset : offset + length])))
    return header, block


def _page(header: dict[str, str], field: str) -> int | None:
    name = header.get(field, "none>").rsplit(":", 1)[-1][:-1]
    return None if name == "none" else int(name)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for header, block, _ in records(inflate(content.as_py())):
                http, payload = block.split(_END.encode(), 1)
                kind = header["WARC-Type"]
                if kind == "response":
                    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                else:
                    size, digest = int(http.rsplit(b": ", 1)[-1]), header["WARC-Payload-Digest"].removeprefix("sha1:")
                rows.append((_page(header, "WARC-Record-ID"), header.get("WARC-Target-URI", ""), size, digest, kind, _page(header, "WARC-Refers-To")))
            if rows:
                types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64()]
                names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of normalised archives; size and digest are those of the full payload."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(f"{folder}/archive=*/part=warc").select("content")
    return files.mapInArrow(_read, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages to archives, normalise these and read them back."""
    spark = pages.sparkSession
    raw, out = new_folder(spark, "crawl"), new_folder(spark, "archives")
    write_archives(pages, raw)
    normalise_archives(spark, raw, out)
    return read_archives(spark, out)
