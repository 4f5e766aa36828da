"""Web archives: WARC records in Zstandard files, one frame a record, with a shared dictionary in front.

A file starts with a skippable frame that holds the dictionary, so it can be
read without anything else. Spark's text writer and binary file reader move the
files, so they can lie in any storage that Spark reaches. Between records the
writer puts an empty skippable frame, which every Zstandard reader ignores.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)
#: An empty skippable frame (0x184D2A50, length 0); all its bytes are ASCII.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
RECORD = "page_id {id}, url string, record_type string, refers_to {id}, payload_bytes long, payload_digest string, payload binary"


def described(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """What to archive of each page: (page_id, url, payload, payload_digest, refers_to).

    Of pages with equal payloads of ``least_bytes`` or more, the others refer to
    the one with the largest id. A null html is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_digest", F.sha1("payload"))
    large = rows.where(F.octet_length("payload") >= least_bytes).select("page_id", "payload_digest")
    last = large.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(last, "payload_digest").where("page_id != refers_to").select("page_id", "payload_digest", "refers_to").distinct()
    return rows.join(revisits, ["page_id", "payload_digest"], "left")


def train_dictionary(pages: DataFrame, samples: int = 1000, sample_chars: int = 16_000, size: int = 64_000) -> bytes:
    """A compression dictionary from the beginnings of about ``samples`` pages; empty if there are too few to learn from."""
    share = min(1.0, samples / max(1, pages.count()))
    drawn = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < share * (1 << 30)).select(F.substring("html", 1, sample_chars)).limit(2 * samples)
    texts = [r[0].encode() for r in drawn.collect() if r[0]]
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    kind = "response" if refers_to is None else "revisit"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write(pages: DataFrame, folder: str, dictionary: bytes = b"", date: str = "1970-01-01T00:00:00Z") -> None:
    """Writes a record for each row of ``described`` pages to new files in ``folder``, one file a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=True)
        frames = [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
        for batch in batches:
            for i in range(batch.num_rows):
                frames.append(packer.compress(_record(*(column[i].as_py() for column in batch.columns), date)))
                if len(frames) >= 500:
                    yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
                    frames = []
        if frames:
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])

    frames = pages.select("page_id", "url", "payload", "payload_digest", "refers_to").mapInArrow(run, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(folder)


def _frames(content: bytes) -> Iterator[bytes]:
    """The records of one file, with the dictionary taken from its leading frame."""
    view, at, unpacker = memoryview(content), 0, None
    while at < len(view):
        magic, length = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE:
            if at == 0 and magic == DICTIONARY_MAGIC and length:
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[8 : 8 + length])))
            at += 8 + length
            continue
        unpacker = unpacker or zstandard.ZstdDecompressor()
        frame, parts = unpacker.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a record")
            part = view[at : at + (1 << 16)]
            parts.append(frame.decompress(part))
            at += len(part) - len(frame.unused_data)
        yield b"".join(parts)


def parse(record: bytes) -> dict:
    """Headers and payload of one record; raises ``ValueError`` if a header, a length or the digest is wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    if not found or version != "WARC/1.1" or headers.get("WARC-Type") not in ("response", "revisit"):
        raise ValueError(f"not a response or revisit record: {head[:80]!r}")
    length = int(headers["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"{headers['WARC-Record-ID']}: its length is {len(rest) - 4}, not {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"{headers['WARC-Record-ID']}: its payload doesn't match its length and digest")
    return headers | {"payload": payload, "payload_bytes": size, "payload_digest": digest}


def read(spark: SparkSession, folder: str, id_type: str = "bigint") -> DataFrame:
    """Every record of the archives in ``folder``, checked: (page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload).

    ``payload_bytes`` and ``payload_digest`` of a revisit are those of the
    payload it refers to; its own ``payload`` is null. A damaged record fails
    the read.
    """
    name = re.compile(r"<urn:page:(.*)>")

    def row(record: dict) -> dict:
        revisit = record["WARC-Type"] == "revisit"
        return {
            "page_id": name.fullmatch(record["WARC-Record-ID"])[1] or None,
            "url": record.get("WARC-Target-URI"),
            "record_type": record["WARC-Type"],
            "refers_to": name.fullmatch(record["WARC-Refers-To"])[1] if revisit else None,
            "payload_bytes": record["payload_bytes"],
            "payload_digest": record["payload_digest"],
            "payload": None if revisit else record["payload"],
        }

    kinds = pa.schema([(n, pa.string()) for n in ("page_id", "url", "record_type", "refers_to")] + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for record in _frames(content.as_buffer()):
                    rows.append(row(parse(record)))
                    if len(rows) >= 500:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, kinds)

    files = spark.read.format("binaryFile").load(folder).select("content")
    records = files.mapInArrow(run, RECORD.format(id="string"))
    return records.withColumns({c: F.col(c).cast(id_type) for c in ("page_id", "refers_to")})


def round_trip(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Archives all ``pages`` (page_id, url, html) in ``folder`` and reads them back."""
    kind = pages.schema["page_id"].dataType.simpleString()
    write(described(pages), folder, train_dictionary(pages), date)
    return read(pages.sparkSession, folder, kind)
