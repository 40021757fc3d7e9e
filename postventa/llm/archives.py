"""Web pages as WARC archives, and archives as tables of payload chunks.

Records are put together from columns and written with Spark's text writer, whose
line end closes each record, so archives go to any storage Spark can reach and a
task that is run again replaces its own file. A payload over the segment size
becomes several records, as the format provides: the first and its continuations.

Reading never holds a whole record. Lines arrive in file order and leave as rows of
record and chunk number, each with the length and SHA-1 of the payload up to there,
so the last chunk of a record carries those of the whole payload.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postventa.llm.texts import read
from postventa.session import shared_dir

SEGMENT_BYTES = 1 << 20
CHUNK_BYTES = 1 << 20
# Payloads from this size on are stored once.
LEAST_REVISIT_BYTES = 1000
CHUNKS = (
    "page_id long, url string, record_type string, refers_to long, chunk_no long, data binary, "
    "payload_bytes long, payload_digest string, last boolean"
)


def record_id(page_id: Column) -> Column:
    """A URN for a page's record, the same whenever it is made."""
    name = F.md5(F.concat(F.lit("page "), F.coalesce(page_id.cast("string"), F.lit("unknown"))))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def header(fields: dict[str, Column]) -> Column:
    """Record header; fields that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")) for name, value in fields.items()]
    return F.concat(F.lit("WARC/1.1\r\n"), *(F.coalesce(line, F.lit("")) for line in lines), F.lit("\r\n"))


def archive_records(pages: DataFrame, date: str) -> DataFrame:
    """Column ``value`` with the WARC records of ``pages``, without their last line end.

    Of the pages with equal payloads of at least ``LEAST_REVISIT_BYTES``, that with the
    largest ``page_id`` is stored as response; the others are revisits of it, a null
    id counting as smaller than any. Rows with the same id and payload are all
    responses. A null payload is empty.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit("").cast("binary"))
    stored = pages.select("page_id", "url", payload.alias("payload")).select(
        "*", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes")
    )
    large = stored.filter(F.col("bytes") >= LEAST_REVISIT_BYTES)
    kept = large.groupBy("digest").agg(F.max("page_id").alias("kept"))
    decided = stored.join(kept, "digest", "left")
    revisit = F.col("kept").isNotNull() & (F.col("page_id").isNull() | (F.col("page_id") < F.col("kept")))
    decided = decided.withColumn("revisit", revisit).withColumn(
        "segments", F.when(F.col("revisit"), 1).otherwise(F.greatest(F.lit(1), F.ceil(F.col("bytes") / SEGMENT_BYTES)))
    )
    cut = decided.withColumn("segment", F.explode(F.sequence(F.lit(1).cast("long"), F.col("segments").cast("long"))))
    part = F.substring("payload", ((F.col("segment") - 1) * SEGMENT_BYTES + 1).cast("int"), F.lit(SEGMENT_BYTES))
    first, last = F.col("segment") == 1, F.col("segment") == F.col("segments")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("bytes").cast("string"),
        F.lit("\r\n\r\n"),
    ).cast("binary")
    nothing = F.lit("").cast("binary")
    block = F.concat(F.when(first, http).otherwise(nothing), F.when(F.col("revisit"), nothing).otherwise(part))
    several = F.col("segments") > 1
    own_id = record_id(F.col("page_id"))
    head = header(
        {
            "WARC-Type": F.when(F.col("revisit"), "revisit").when(first, "response").otherwise("continuation"),
            "WARC-Record-ID": F.when(first, own_id).otherwise(record_id(F.concat_ws(" ", "page_id", "segment"))),
            "WARC-Date": F.lit(date),
            "WARC-Target-URI": F.regexp_replace("url", r"[\r\n]", ""),
            "WARC-Payload-Digest": F.when(first, F.concat(F.lit("sha1:"), F.col("digest"))),
            "WARC-Refers-To": F.when(F.col("revisit"), record_id(F.col("kept"))),
            "WARC-Profile": F.when(
                F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            ),
            "WARC-Segment-Number": F.when(several, F.col("segment")),
            "WARC-Segment-Origin-ID": F.when(~first, own_id),
            "WARC-Segment-Total-Length": F.when(several & last, F.col("bytes") + F.octet_length(http)),
            "Page-ID": F.col("page_id"),
            "Page-Refers-To": F.when(F.col("revisit"), F.col("kept")),
            "Page-Length": F.when(F.col("revisit"), F.col("bytes")),
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length("block"),
        }
    )
    record = F.concat(head.cast("binary"), F.col("block"), F.lit("\r\n\r").cast("binary"))
    return cut.withColumn("block", block).select(record.cast("string").alias("value"))


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files into the new
    folder ``folder``. ``date`` is the capture time given in the records."""
    archive_records(pages, date).write.option("compression", "gzip").option("lineSep", "\n").text(folder)


class RecordReader:
    """Turns the lines of an archive into chunk rows."""

    def __init__(self) -> None:
        self.fields: dict[str, str] | None = None  # of the record whose header is being read
        self.left = 0  # bytes of its block to come
        self.in_http_header = False
        self.page: dict = {}
        self.data = bytearray()

    def read(self, line: bytes) -> Iterator[dict]:
        """Rows that are complete with ``line``, given without its line end."""
        if self.left:
            yield from self._block(line + b"\n")
        elif self.fields is None:
            if line.startswith(b"WARC/"):
                self.fields = {}
        elif line.strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            self.fields[name.strip().lower()] = value.strip()
        else:
            yield from self._begin()

    def _begin(self) -> Iterator[dict]:
        fields = self.fields
        self.left = int(fields.get("content-length", 0))
        if fields.get("warc-type") != "continuation":
            number = {k: int(fields[k]) if fields.get(k) else None for k in ("page-id", "page-refers-to", "page-length")}
            self.page = {
                "page_id": number["page-id"],
                "url": fields.get("warc-target-uri"),
                "record_type": fields.get("warc-type"),
                "refers_to": number["page-refers-to"],
            }
            self.chunk, self.bytes, self.digest = 0, 0, sha1()
            self.in_http_header = fields.get("content-type", "").startswith("application/http")
            # A revisit has no payload; its header describes that of the other record.
            self.described = (number["page-length"], fields.get("warc-payload-digest", "").removeprefix("sha1:"))
        if not self.left:
            yield from self._end()

    def _block(self, line: bytes) -> Iterator[dict]:
        part = line[: self.left]
        self.left -= len(part)
        if self.in_http_header:
            self.in_http_header = bool(part.strip())
        else:
            self.digest.update(part)
            self.bytes += len(part)
            self.data += part
            if len(self.data) >= CHUNK_BYTES and self.left:
                yield self._chunk(last=False)
        if not self.left:
            yield from self._end()

    def _end(self) -> Iterator[dict]:
        fields, self.fields = self.fields, None
        more = "warc-segment-number" in fields and "warc-segment-total-length" not in fields
        if self.data or not more:
            yield self._chunk(last=not more)

    def _chunk(self, last: bool) -> dict:
        row = self.page | {
            "chunk_no": self.chunk, "data": bytes(self.data), "payload_bytes": self.bytes,
            "payload_digest": self.digest.hexdigest(), "last": last,
        }
        if self.page["record_type"] == "revisit":
            row["payload_bytes"], row["payload_digest"] = self.described
        self.chunk += 1
        self.data.clear()
        return row


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The payloads in the gzipped WARC files of ``folder`` as rows of chunks.

    ``chunk_no`` counts from 0 within a record, ``payload_bytes`` and
    ``payload_digest`` (SHA-1 in hex) cover the payload up to the end of the chunk,
    and ``last`` marks a record's last chunk. A revisit is one chunk without data,
    with length and digest of the payload it refers to.
    """
    schema = to_arrow_schema(StructType.fromDDL(CHUNKS))

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, rows, held = RecordReader(), [], 0
        for batch in batches:
            for line in batch.column(0):
                for row in reader.read(line.as_py()):
                    rows.append(row)
                    held += len(row["data"])
                if held >= 8 * CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    lines = spark.read.option("lineSep", "\n").text(folder)
    return lines.select(F.col("value").cast("binary").alias("value")).mapInArrow(chunks, CHUNKS)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as archives, read them back and describe each page's record."""
    folder = f"{shared_dir(spark)}/archives-{uuid.uuid4().hex}"
    write_archives(read(spark, root, "pages"), folder)
    return (
        read_archives(spark, folder)
        .filter("last")
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    )
