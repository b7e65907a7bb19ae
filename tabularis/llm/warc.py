"""WARC archives in Zstandard with a shared dictionary: writer and reader.

An archive starts with a skippable frame that holds the dictionary, followed
by one frame per record, so records can be read one at a time.  Archives are
rows of a table with a binary column ``content``, the same column that Spark's
``binaryFile`` source gives for archives kept as files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.operators.persist import written
from tabularis.sources import read_table

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_MAGIC = b"\x37\xa4\x30\xec"
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
#: Uncompressed bytes after which a new archive begins.
ARCHIVE_BYTES = 32 << 20
DICTIONARY_BYTES = 16 << 10
#: Bytes of the archive's first records that its dictionary is trained on, at most.
TRAINING_BYTES = 1 << 20
ID_PREFIX = "urn:record:"
RECORD = ("record_id string, url string, date string, record_type string, refers_to string, "
          "payload_digest string, payload_bytes bigint, payload binary")


class WarcError(ValueError):
    """An archive that breaks the format."""


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(row: dict) -> bytes:
    """One WARC record; a revisit carries the HTTP header of its payload, but not the payload."""
    payload = row["payload"] or b""
    revisit = row["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    # A line end in an address would begin a new header field.
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"] or "")
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", f"<{ID_PREFIX}{row['record_id']}>"),
        ("WARC-Date", row["date"]),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if revisit:
        fields.append(("WARC-Refers-To", f"<{ID_PREFIX}{row['refers_to']}>"))
        fields.append(("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode("utf-8", "replace") + block + b"\r\n\r\n"


def write_archive(records: list[bytes]) -> bytes:
    """Records as one archive; too few records to train a dictionary on get none."""
    samples, size = [], 0
    for record in records:
        samples.append(record[: 64 << 10])
        size += len(samples[-1])
        if size > TRAINING_BYTES:
            break
    try:
        trained = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), samples, k=256, d=8)
        out = [struct.pack("<II", DICTIONARY_FRAME, len(trained.as_bytes())), trained.as_bytes()]
        packer = zstandard.ZstdCompressor(3, dict_data=trained)
    except (zstandard.ZstdError, ValueError):
        out, packer = [], zstandard.ZstdCompressor(3)
    return b"".join([*out, *map(packer.compress, records)])


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in
            (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}


def _parse(record: bytes) -> dict:
    """The row of a decoded record, after its headers, lengths and digest have been checked.

    The payload is what follows the HTTP header, or the whole block of records
    that hold no HTTP message, such as ``warcinfo``.
    """
    head, blank, rest = record.partition(b"\r\n\r\n")
    if not blank or not head.startswith(b"WARC/1."):
        raise WarcError("a record does not start with a WARC header")
    fields = _fields(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
    if missing:
        raise WarcError(f"a record has no {', '.join(sorted(missing))}")
    name, length = fields["warc-record-id"], _length(fields["content-length"])
    if length is None or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise WarcError(f"{name}: the block does not have the {length} bytes it names")
    payload, size = rest[:length], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = _length(_fields(http).get("content-length"))
    revisit, digest = fields["warc-type"] == "revisit", fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if not revisit:
        own = payload_digest(payload)
        # Digests by other algorithms carry their own prefix and are passed on.
        if size not in (None, len(payload)) or (digest and ":" not in digest and digest != own):
            raise WarcError(f"{name}: the payload does not match its length and digest")
        size, digest = len(payload), digest or own
    plain = lambda v: v and v.strip("<>").removeprefix(ID_PREFIX)
    return {"record_id": plain(name), "url": fields.get("warc-target-uri"), "date": fields["warc-date"],
            "record_type": fields["warc-type"], "refers_to": plain(fields.get("warc-refers-to")),
            "payload_digest": digest or None, "payload_bytes": size, "payload": None if revisit else payload}


def _length(text: str | None) -> int | None:
    return int(text) if text and text.isdecimal() else None


def read_archive(content: bytes) -> Iterator[dict]:
    """Rows of an archive, decoded one frame at a time."""
    at, dictionary = 0, None
    if len(content) >= 8 and struct.unpack_from("<I", content)[0] == DICTIONARY_FRAME:
        at = 8 + struct.unpack_from("<I", content, 4)[0]
        raw = content[8:at]
        if len(raw) < at - 8:
            raise WarcError("the dictionary frame is cut off")
        if raw.startswith(FRAME_MAGIC):
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        if not raw.startswith(DICTIONARY_MAGIC):
            raise WarcError("the leading frame holds no dictionary")
        dictionary = zstandard.ZstdCompressionDict(raw)
    reader, view = zstandard.ZstdDecompressor(dict_data=dictionary), memoryview(content)
    while at < len(content):
        frame = reader.decompressobj()
        parts, step = [], 64 << 10
        while not frame.eof:
            if at >= len(content):
                raise WarcError("the last frame is cut off")
            try:
                parts.append(frame.decompress(view[at : at + step]))
            except zstandard.ZstdError as error:
                raise WarcError(f"a frame at byte {at} cannot be decoded") from error
            at += len(view[at : at + step])
        at -= len(frame.unused_data)
        yield _parse(b"".join(parts))


def with_revisits(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: of equal payloads, the largest id of another row that holds it.

    Null for that row itself, for payloads under ``least_bytes`` and for null
    ids.  Payloads are compared by SHA-1.
    """
    payload = F.coalesce(payload_col, F.lit(b""))
    keyed = pages.withColumn("__digest", F.sha1(payload))
    first = keyed.groupBy("__digest").agg(F.max(id_col).alias("__first"))
    other = (F.col("__first") > F.col(id_col)) & (F.length(payload) >= least_bytes)
    return keyed.join(first, "__digest").withColumn("refers_to", F.when(other, F.col("__first"))).drop("__digest", "__first")


def to_archives(records: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Pack ``record_id``, ``url``, ``refers_to`` and binary ``payload`` into archives (``content``).

    ``date`` says when a payload was fetched (a UTC time as text, such as
    2024-05-01T12:00:00Z); without such a column it is the time of this call.
    """
    if "date" not in records.columns:
        records = records.withColumn("date", F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for i in range(len(batch)):
                held.append(_record({n: batch.column(k)[i].as_py() for k, n in enumerate(batch.schema.names)}))
                size += len(held[-1])
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([write_archive(held)], pa.binary())], ["content"])
                    held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([write_archive(held)], pa.binary())], ["content"])

    return records.select("record_id", "url", "date", "refers_to", "payload").mapInArrow(run, "content binary")


def from_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives in column ``content``; raises WarcError on a broken one."""
    names = ["record_id", "url", "date", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    schema = pa.schema([(n, {"payload_bytes": pa.int64(), "payload": pa.binary()}.get(n, pa.string())) for n in names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in read_archive(content.as_py() or b""):
                    rows.append(row)
                    size += len(row["payload"] or b"")
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("content").mapInArrow(run, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives, read them back, and list their records without the payloads."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    records = with_revisits(pages.withColumn("payload", F.coalesce("html", F.lit("")).cast("binary")), "page_id", "payload")
    records = records.select(F.col("page_id").cast("string").alias("record_id"), "url",
                             F.col("refers_to").cast("string").alias("refers_to"), "payload")
    archives = written(to_archives(records), "archives")
    return from_archives(archives).select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"))
