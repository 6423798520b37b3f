"""Check that synthetic CSV files parse to the same rows regardless of input split size."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from orderloom.sources.csv_rows import ExportError, read_columns
from tests.comparing import to_sorted_rows
from tests.running import start_checks

PLAIN = [("1", "toys"), ("2", "books")]
FILES = {
    "lf": (b"id,text\n1,toys\n2,books\n", PLAIN),
    "crlf": (b"\xef\xbb\xbfid,text\r\n1,toys\r\n\r\n2,books", PLAIN),
    "cr": (b"id,text\r1,toys\r2,books\r", PLAIN),
    "lf_header": (b'id,text\n1,toys\r\n2,"books"\r\n', PLAIN),
    "crlf_header": (b"id,text\r\n1,toys\n2,books\n", PLAIN),
    "row_like_header": (b'id,text\nid,text\n1,"\n"', [("id", "text"), ("1", "\n")]),
    "quoted_cr": (b'id,text\n1,"a\rb"\n', [("1", "a\rb")]),
    "quoted_breaks": (
        b'\xef\xbb\xbf"a\r\nnote",id,text\r\n'
        b',1,"a\r\nb"\r\n,2,"\n\n,3,""c""\r"\n,4,12" pipe\r,5, x \n',
        [("1", "a\r\nb"), ("2", '\n\n,3,"c"\r'), ("4", '12" pipe'), ("5", " x ")],
    ),
}


def session_with_split_size(spark, split_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def read_at_sizes(request, spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("files")

    def write_and_read(name):
        (input_dir / name).write_bytes(FILES[name][0])
        sessions = (spark, session_with_split_size(spark, 30))
        return [
            to_sorted_rows(read_columns(session, str(input_dir / name), ["id", "text"]))
            for session in sessions
        ]

    yield from start_checks(request, write_and_read)


@pytest.mark.parametrize("name", FILES)
def test_line_breaks_delimit_rows_only_outside_quotes(read_at_sizes, name):
    unsplit_rows, split_rows = read_at_sizes[name].result()
    assert sorted(unsplit_rows) == sorted(split_rows) == sorted(FILES[name][1])


def test_single_multiline_csv_is_parsed_across_partitions(spark, tmp_path):
    rng = random.Random(0)
    fragments = ["\n", "\r\n", "\r", '"', ",", "\\", " é", "7,row\n"]
    sizes = [rng.choice([1, 2, 3, 30]) for _ in range(400)] + [4_000, 1]
    rows = [
        (str(i), "".join(rng.choices(fragments, k=size)))
        for i, size in enumerate(sizes)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("id", "text"), *rows])
    (tmp_path / "one.csv").write_bytes(buffer.getvalue().encode())

    actual = read_columns(
        session_with_split_size(spark, 1_000), str(tmp_path / "one.csv"), ["id", "text"]
    )
    actual = actual.withColumn("task", spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == sorted(rows)
    assert len({row.task for row in actual}) > 4


@pytest.mark.parametrize("text", ["books", "two\nlines"])
def test_reads_part_files_with_different_column_order(spark, tmp_path, text):
    (tmp_path / "a [1]*.csv").write_text("id,text\n1,toys\n")
    (tmp_path / "b.csv").write_text(f'text,extra,id\n"{text}",x,2\n')
    (tmp_path / "empty.csv").write_text("")
    actual_df = read_columns(spark, str(tmp_path), ["id", "text"])
    assert to_sorted_rows(actual_df) == [("1", "toys"), ("2", text)]
    with pytest.raises(ExportError, match="extra"):
        read_columns(spark, str(tmp_path), ["id", "extra"])


@pytest.mark.parametrize(
    ("end", "message"), [('2,"open\n', "never closed"), ("2\n", "MALFORMED")]
)
def test_malformed_row_in_multiline_csv_raises(spark, tmp_path, end, message):
    (tmp_path / "broken.csv").write_text(f'id,text\n1,"a\nb"\n{end}')
    with pytest.raises(Exception, match=message):
        read_columns(spark, str(tmp_path), ["id"]).collect()
