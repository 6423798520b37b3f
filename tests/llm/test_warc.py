import hashlib
import random
import struct
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import AnalysisException

from orderloom.llm import queries, statements
from orderloom.llm.seekable import SeekableReader, SeekableWriter
from orderloom.llm.warc import WarcArchive
from tests.llm.corpora import assert_agrees_with_sql, sort_rows

SCHEMA = "page_id long, url string, html string, payload string, key int"
LARGE, ALMOST = "é" * 500, "x" * 999

# Synthetic pages, including one that mimics WARC record framing.
PAGES = [
    *((page_id, f"https://example.com/{page_id}", LARGE) for page_id in range(60)),
    *((page_id, None, ALMOST) for page_id in (60, 61)),
    *[(62, "https://example.com/twice", "t" * 1_000)] * 2,
    (63, "https://example.com/a b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (64, "", None),
    (65, "https://example.com/ü", ""),
    (66, "https://example.com/long", random.Random(0).randbytes(150_000).hex()),
    (None, "https://example.com/no-id", LARGE),
]


def pages(spark, rows):
    return spark.createDataFrame([(*row, "extra", 1) for row in rows], SCHEMA).coalesce(
        2
    )


@pytest.fixture(scope="module")
def archive(strained, tmp_path_factory):
    archive = WarcArchive(strained, str(tmp_path_factory.mktemp("warc") / "with space"))
    archive.write(pages(strained, PAGES), frame_bytes=2_000, bundle_bytes=3_000)
    return archive


def test_records_round_trip_with_revisits_referencing_max_page_id(archive):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        is_revisit = html == LARGE and page_id != 59
        record = ("revisit", 59, None) if is_revisit else ("response", None, payload)
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record)
        )
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert sort_rows(archive.records().select(columns).collect()) == sort_rows(expected)


def test_urls_are_sanitized_in_headers(archive):
    urls = dict(archive.records().select("page_id", "url").collect())
    assert urls[63] == "https://example.com/a%20b%0D%0AWARC-Type:%20revisit"
    assert urls[60] == urls[64] == "about:blank"


def test_payload_lookup_resolves_revisit_records(strained, archive):
    page_ids_df = strained.createDataFrame([[0], [0], [64], [404]], "page_id long")
    assert sorted(archive.payloads(page_ids_df).collect()) == [
        (0, LARGE.encode()),
        (64, b""),
    ]


def test_bundles_are_standard_zstd_with_valid_seek_table(archive):
    entries = archive.index().collect()
    bundles = {entry.bundle for entry in entries}
    assert len(bundles) > 2 and any(entry.frame and entry.offset for entry in entries)
    for name in bundles:
        data = Path(archive.path, "bundles", name).read_bytes()
        frame_count, _, magic = struct.unpack("<IBI", data[-9:])
        seek_table = list(struct.iter_unpack("<II", data[-9 - 8 * frame_count : -9]))
        content = (
            zstandard.ZstdDecompressor()
            .stream_reader(data, read_across_frames=True)
            .read()
        )
        assert magic == 0x8F92EAB1
        assert sum(size for size, _ in seek_table) == len(data) - 17 - 8 * frame_count
        for entry in (entry for entry in entries if entry.bundle == name):
            start = sum(size for _, size in seek_table[: entry.frame]) + entry.offset
            record = content[start : start + entry.length]
            assert record.startswith(b"WARC/1.1\r\n") and record.endswith(b"\r\n\r\n")
            assert f"WARC-Record-ID: <{entry.record_id}>".encode() in record


def test_corrupt_frame_does_not_affect_other_frames(tmp_path):
    path = tmp_path / "two.zst"
    with SeekableWriter(path.as_uri(), frame_bytes=1) as writer:
        assert [writer.append(record) for record in (b"first", b"second")] == [
            (0, 0),
            (1, 0),
        ]
    # Simulate corruption in the first frame.
    path.write_bytes(path.read_bytes().replace(b"first", b"fir5t"))
    with SeekableReader(str(path)) as reader:
        assert reader.frame(1) == b"second"
        with pytest.raises(zstandard.ZstdError):
            reader.frame(0)
    path.write_bytes(path.read_bytes()[:-1])
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(str(path))


def test_empty_archive_is_readable_and_rejects_overwrite(spark, tmp_path):
    archive = WarcArchive(spark, str(tmp_path))
    archive.write(pages(spark, []))
    assert archive.records().collect() == []
    with pytest.raises(AnalysisException):
        archive.write(pages(spark, PAGES))


def test_report_matches_sql(spark, sample_dir):
    report_df = queries.warc_round_trip(spark, sample_dir)
    assert_agrees_with_sql(report_df, statements.WARC_RECORDS_SQL, sample_dir)
