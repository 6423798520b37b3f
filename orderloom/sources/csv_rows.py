"""Read CSV files as string columns, with parallelism that scales with file size.

A row ends at an unquoted LF, CR or CRLF. Quoted content is preserved, and a quote only opens a
quoted field at the start of that field. Blank rows are skipped. Each file has its own header.

If no quoted field contains a line break, every line is a row and Spark's reader splits the files.
Otherwise, multiline rows are reassembled first. Each split is parsed for both initial states,
outside and inside quotes, and a pass over per-split summaries then resolves the actual state.
"""

import csv
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    from_csv,
    inline,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    when,
)

from orderloom.operators.joins import lookup_join
from orderloom.sources.workspace import save

_OPTIONS = {"escape": '"', "mode": "FAILFAST", "columnPruning": "false"}

_QUOTED = r'(?:[^"]++|"")*+"'
_UNQUOTED = r"[^,\r]*+"
_FIELD = rf'(?:"{_QUOTED}|(?!")){_UNQUOTED}'
_ROW = rf"{_FIELD}(?:,{_FIELD})*+"
_REMAINING_FIELDS = rf"(?:[,\r]{_FIELD})*+\z"

# Patterns matching a line that ends outside quotes, keyed by the line's initial quote state.
_ENDS_OUTSIDE_QUOTES = {
    "outside": rf"\A{_FIELD}{_REMAINING_FIELDS}",
    "inside": rf"\A{_QUOTED}{_UNQUOTED}{_REMAINING_FIELDS}",
}
_NOT_BLANK = r"[^\x00-\x20]"


class ExportError(ValueError):
    """Raised when an export source or column is missing or ambiguous."""


def read_columns(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read the named columns from a CSV file or folder, resolving them from each file's header.

    A missing column raises immediately. A row with the wrong field count raises when evaluated.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        "value",
    )
    is_header_candidate = (col("split") == 0) & col("value").rlike(_NOT_BLANK)
    lines = lines.withColumn("heading", when(is_header_candidate, col("line")))
    summaries = _summarize_files(lines).collect()
    if not summaries:
        raise ExportError(f"{path} has no header")
    headers, rows = {summary.file: summary.header for summary in summaries}, None
    if any(summary.has_breaks for summary in summaries):
        rows = _reassemble_rows(
            lines, across_splits=any(summary.is_split for summary in summaries)
        )
        if any(summary.header_goes_on for summary in summaries):
            headers = dict(rows.filter("is_header").select("file", "text").collect())

    def read_files_with_header(header: str) -> DataFrame:
        schema = _schema_from_header(header, path, names)
        matching_files = [
            file for file, file_header in headers.items() if file_header == header
        ]
        all_match = len(matching_files) == len(headers)
        if rows is None:
            source = (
                path
                if all_match
                else [_escape_glob(spark, file) for file in matching_files]
            )
            return (
                spark.read.options(header=True, **_OPTIONS)
                .csv(source, schema)
                .select(*names)
            )
        data_rows = (
            rows if all_match else rows.filter(col("file").isin(matching_files))
        ).filter("NOT is_header")
        return data_rows.select(
            inline(array(from_csv("text", schema, _OPTIONS)))
        ).select(*names)

    return reduce(
        DataFrame.union, map(read_files_with_header, sorted(set(headers.values())))
    )


def _summarize_files(lines: DataFrame) -> DataFrame:
    """Return the first line of each non-blank ``file`` and whether it may have multiline fields."""
    value = col("value")
    has_open_quote = ~value.rlike(_ENDS_OUTSIDE_QUOTES["outside"])
    has_line_break = value.contains('"') & (
        has_open_quote | value.contains("\r") & value.rlike(r"\r(?!\z)")
    )
    header = regexp_extract(min_by(value, "heading"), r"[^\r]+", 0)
    summaries = lines.groupBy("file").agg(
        header.alias("header"),
        (~header.rlike(_ENDS_OUTSIDE_QUOTES["outside"])).alias("header_goes_on"),
        # collect_set makes Spark use hash aggregation instead of sorting all lines.
        array_max(collect_set(has_line_break)).alias("has_breaks"),
        (F.max("split") > 0).alias("is_split"),
    )
    return summaries.dropna(subset="header")


def _reassemble_rows(lines: DataFrame, across_splits: bool) -> DataFrame:
    """Reassemble lines into CSV rows with ``file``, ``is_header`` and ``text`` columns."""
    assigned_lines = _assign_lines_to_rows(lines, across_splits)
    is_single_line = (col("start") == col("line")) & ~col("open")
    fragments = sort_array(collect_list(struct("split", "line", "value")))
    quote_error = raise_error(concat(lit("a quote is never closed in "), "file"))
    text = when(bool_and("open"), quote_error).otherwise(
        array_join(fragments.value, "\n")
    )
    multiline_chunks = (
        assigned_lines.filter(~is_single_line)
        .groupBy("file", "start")
        .agg(F.min("heading"), text)
    )
    chunks = (
        assigned_lines.filter(is_single_line)
        .select("file", "start", "heading", "value")
        .union(multiline_chunks)
    )

    rows = regexp_extract_all("value", lit(_ROW), 0)
    rows = F.filter(rows, lambda row: row.rlike(_NOT_BLANK))
    is_header = col("start").eqNullSafe(col("heading")) & (col("index") == 0)
    exploded = chunks.select("*", posexplode(rows).alias("index", "text"))
    return exploded.select("file", is_header.alias("is_header"), "text")


def _assign_lines_to_rows(lines: DataFrame, across_splits: bool) -> DataFrame:
    """Tag each line with its row's ``start`` line and whether it ends with a quote ``open``."""
    split_window = Window.partitionBy("file", "split").orderBy("line")
    transitions = {
        state: ~col("value").rlike(pattern)
        for state, pattern in _ENDS_OUTSIDE_QUOTES.items()
    }
    line_states = lines.withColumns(transitions).withColumns(
        {
            state: _ends_inside_quotes(split_window, state == "inside")
            for state in transitions
        }
        | {
            "heading": F.min("heading").over(split_window),
            "key": F.min("line").over(split_window),
        }
    )

    def parse_from_state(initial_state: str) -> Column:
        is_continuation = lag(initial_state, default=initial_state == "inside").over(
            split_window
        )
        row_start = F.max(when(~is_continuation, col("line"))).over(split_window)
        return struct(col(initial_state).alias("open"), row_start.alias("start"))

    candidate_parses = {f"if_{state}": parse_from_state(state) for state in transitions}
    if not across_splits:
        return line_states.withColumns(candidate_parses).select("*", "if_outside.*")

    lines = save(line_states.withColumns(candidate_parses))
    file_window = Window.partitionBy("file").orderBy("split")
    resolved_parse = when(col("begins_inside"), col("if_inside")).otherwise(
        col("if_outside")
    )
    preceding_splits = file_window.rowsBetween(Window.unboundedPreceding, -1)
    split_states = (
        lines.groupBy("file", "split", "key")
        .agg(
            *(
                max_by(name, "line").alias(name)
                for name in [*transitions, *candidate_parses]
            )
        )
        .withColumn("open", _ends_inside_quotes(file_window, False))
        .withColumn("begins_inside", lag("open", default=False).over(file_window))
        .select(
            "key",
            "begins_inside",
            last(resolved_parse.start, True).over(preceding_splits).alias("carried"),
        )
    )
    return lookup_join(lines, save(split_states), "key", "inner").withColumns(
        {
            "start": coalesce(resolved_parse.start, "carried"),
            "open": resolved_parse.open,
        }
    )


def _ends_inside_quotes(window: WindowSpec, begins_inside: bool) -> Column:
    """Return whether each text segment ends inside quotes, given the window's initial state.

    The ``outside`` and ``inside`` columns say whether a segment that starts in that state ends
    inside quotes. Each segment therefore preserves the state, toggles it or resets it to a fixed
    value.
    """
    outside = col("outside")
    inside = col("inside")
    toggle_count = count_if(outside & ~inside).over(window)
    reset_offset = when(outside == inside, outside.cast("int") + toggle_count)
    last_offset = coalesce(
        last(reset_offset, True).over(window), lit(int(begins_inside))
    )
    return (last_offset + toggle_count) % 2 == 1


def _schema_from_header(header: str, path: str, names: Sequence[str]) -> str:
    """Build an all-string DDL schema from a header, naming unrequested columns by position."""
    header_names = next(csv.reader([header]))
    unresolved_names = [name for name in names if header_names.count(name) != 1]
    if unresolved_names:
        raise ExportError(f"{path} lacks or repeats the columns {unresolved_names}")
    columns = (
        name if name in names else f"_c{index}"
        for index, name in enumerate(header_names)
    )
    return ", ".join(f"`{column}` string" for column in columns)


def _escape_glob(spark: SparkSession, uri: str) -> str:
    """Convert a file URI to a path with glob characters escaped, so it matches only that file."""
    path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uri)).toString()
    return path.translate({ord(char): f"\\{char}" for char in "\\*?[]{}"})
