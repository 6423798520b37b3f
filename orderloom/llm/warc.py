"""Store web pages as WARC records in seekable Zstandard bundles.

An archive is a directory with ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record
to a bundle, a frame and an offset in that frame, so reading a record decompresses only one frame.
Each task attempt writes uniquely named bundles. Only bundles referenced by the index, which Spark
commits last, belong to the archive, so a lost executor leaves at worst an orphaned file.
"""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, nullif, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.llm.batches import MEGABYTE
from orderloom.llm.corpus import materialize
from orderloom.llm.seekable import SeekableReader, SeekableWriter
from orderloom.operators.joins import lookup_join, get_shuffle_partitions

FRAME_BYTES = MEGABYTE // 4
BUNDLE_BYTES = 1024 * MEGABYTE
MIN_REVISIT_BYTES = 1000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DOUBLE_CRLF = b"\r\n\r\n"
_ROW_BATCH_SIZE = 256
_BATCH_BYTES = 8 * MEGABYTE

_IDENTITY_FIELDS = [
    ("page_id", pa.int64()),
    ("record_id", pa.string()),
    ("record_type", pa.string()),
    ("refers_to", pa.int64()),
]
_INDEX_SCHEMA = pa.schema(
    [
        *_IDENTITY_FIELDS,
        ("response_id", pa.string()),
        ("bundle", pa.string()),
        ("frame", pa.int32()),
        ("offset", pa.int64()),
        ("length", pa.int64()),
    ]
)
_RECORDS_SCHEMA = pa.schema(
    [
        *_IDENTITY_FIELDS,
        ("url", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


class WarcArchive:
    """A WARC archive at an absolute ``path`` or URI that must be accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        frame_bytes: int = FRAME_BYTES,
        bundle_bytes: int = BUNDLE_BYTES,
    ) -> None:
        """Write a new archive with one record per (``page_id``, ``url``, ``html``) row.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the highest ID gets a response
        record and the rest get revisit records. Rows tied for that ID all get a response, and null
        IDs rank lowest. Null HTML becomes an empty payload and a null URL becomes ``about:blank``.
        Characters not allowed in a URI are percent-encoded. Other columns are ignored, and empty
        input produces no bundles.
        """
        payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
        hashed_pages = pages.select("page_id", "url", payload).withColumn(
            "key", sha2("payload", 256)
        )
        dedup_candidates = hashed_pages.where(length("payload") >= min_revisit_bytes)
        groups = dedup_candidates.groupBy("key").agg(
            F.max("page_id").alias("last"), count("*").alias("n")
        )
        duplicate_groups = materialize(groups.where(col("n") > 1).drop("n"))
        pages_with_refs = lookup_join(hashed_pages, duplicate_groups, "key").select(
            "page_id", "url", "payload", nullif("last", "page_id").alias("refers_to")
        )
        bundle_dir = f"{self.path}/bundles"
        warc_date = f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            entries = _write_bundles(
                _iter_rows(batches), bundle_dir, warc_date, frame_bytes, bundle_bytes
            )
            return _iter_batches(entries, _INDEX_SCHEMA)

        materialize(
            pages_with_refs.mapInArrow(
                write_partition, from_arrow_schema(_INDEX_SCHEMA)
            ),
            f"{self.path}/index",
        )

    def index(self) -> DataFrame:
        """Return each record's location and the ``response_id`` of the record with its payload."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.path}/index"
        )

    def records(self, entries: DataFrame | None = None) -> DataFrame:
        """Read the records for the given index entries from the bundles. Defaults to all records.

        ``payload_bytes`` and the hex SHA-1 ``payload_digest`` describe the full payload, even for
        revisit records, whose ``payload`` is null. A digest mismatch in a response raises an error.
        """
        bundle_dir = f"{self.path}/bundles"

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _iter_batches(
                _read_records(_iter_rows(batches), bundle_dir), _RECORDS_SCHEMA
            )

        return (
            (self.index() if entries is None else entries)
            .select("bundle", "frame", "offset", "length")
            .repartitionByRange(get_shuffle_partitions(self.spark), "bundle", "frame")
            .sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(read_partition, from_arrow_schema(_RECORDS_SCHEMA))
        )

    def payloads(self, page_ids: DataFrame) -> DataFrame:
        """Return the ``payload`` of each requested ``page_id``, resolving revisits to responses."""
        index = self.index()
        requested = index.join(
            page_ids.select("page_id").distinct(), "page_id", "left_semi"
        )
        response_ids = requested.select(
            col("response_id").alias("record_id")
        ).distinct()
        entries = index.join(response_ids, "record_id", "left_semi").dropDuplicates(
            ["record_id"]
        )
        responses = materialize(self.records(entries).select("record_id", "payload"))
        resolved = lookup_join(
            requested, responses.toDF("response_id", "payload"), "response_id"
        )
        return resolved.select("page_id", "payload")


def _write_bundles(
    pages: Iterator[dict],
    bundle_dir: str,
    warc_date: str,
    frame_bytes: int,
    bundle_bytes: int,
) -> Iterator[dict]:
    """Write pages to bundles, rolling over at ``bundle_bytes``, and yield their index entries."""
    for first_page in pages:
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        with SeekableWriter(f"{bundle_dir}/{bundle_name}", frame_bytes) as writer:
            for page in chain([first_page], pages):
                entry, record = _format_record(page, warc_date)
                frame_index, offset = writer.append(record)
                yield dict(
                    entry,
                    bundle=bundle_name,
                    frame=frame_index,
                    offset=offset,
                    length=len(record),
                )
                if writer.size() >= bundle_bytes:
                    break


def _read_records(entries: Iterator[dict], bundle_dir: str) -> Iterator[dict]:
    """Read the records for sorted index entries, decompressing each frame only once."""
    for bundle_name, bundle_entries in groupby(entries, itemgetter("bundle")):
        with SeekableReader(f"{bundle_dir}/{bundle_name}") as reader:
            for frame_index, frame_entries in groupby(
                bundle_entries, itemgetter("frame")
            ):
                frame = reader.frame(frame_index)
                for entry in frame_entries:
                    yield entry | _parse_record(
                        frame[entry["offset"] : entry["offset"] + entry["length"]]
                    )


def _format_record(page: dict, warc_date: str) -> tuple[dict, bytes]:
    """Return a page's index metadata and WARC record. Revisits have HTTP headers but no body."""
    payload = page["payload"]
    refers_to = page["refers_to"]
    is_revisit = refers_to is not None
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    record_id, response_id = (
        uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id}/{digest}").urn
        for page_id in (page["page_id"], refers_to if is_revisit else page["page_id"])
    )
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{response_id}>" if is_revisit else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    entry = {
        "page_id": page["page_id"],
        "record_id": record_id,
        "record_type": warc_headers["WARC-Type"],
        "refers_to": refers_to,
        "response_id": response_id,
    }
    return entry, _format_header("WARC/1.1", warc_headers) + block + _DOUBLE_CRLF


def _parse_record(record: bytes) -> dict:
    warc_headers, body = _split_header(record)
    http_headers, payload = _split_header(body[: int(warc_headers["Content-Length"])])
    digest = base64.b32decode(warc_headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_revisit = warc_headers["WARC-Type"] == "revisit"
    if not is_revisit and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"the payload of {warc_headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        warc_headers.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "record_id": warc_headers["WARC-Record-ID"].strip("<>"),
        "record_type": warc_headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "url": warc_headers["WARC-Target-URI"],
        "payload_bytes": int(http_headers["Content-Length"]),
        "payload_digest": digest.hex(),
        "payload": None if is_revisit else payload,
    }


def _format_header(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _DOUBLE_CRLF


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_DOUBLE_CRLF)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            yield from batch.slice(start, _ROW_BATCH_SIZE).to_pylist()


def _iter_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches, flushing when total record length reaches ``_BATCH_BYTES``."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += row["length"]
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
