"""Reports that run each operator with default settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_remove,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from orderloom.llm import decontamination, pieces, pii_patterns, ppm, toxicity
from orderloom.llm.corpus import read_table
from orderloom.llm.exact_dedup import group_exact_duplicates
from orderloom.llm.license_templates import COMMON_NAMES
from orderloom.llm.licenses import scan_licenses
from orderloom.llm.line_dedup import dedup_lines
from orderloom.llm.pii import detect_pii_spans
from orderloom.llm.simhash import group_near_duplicates
from orderloom.llm.warc import WarcArchive
from orderloom.sources.workspace import new_folder, save_result


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and highest similarity score (0 if nothing matches).

    The baseline columns count only the common names of the MIT, Apache and GPL licenses.
    """

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches.label)), ",")

    matches = col("matches")
    base_matches = F.filter(
        matches, lambda match: match.template.isin([t.name for t in COMMON_NAMES])
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _size_as_long(base_matches).alias("n_base"),
        array_min(base_matches.start).cast("long").alias("first_word"),
        array_max(base_matches.start).cast("long").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches.similarity), lit(0.0)).alias("score"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages as WARC to ``output`` or the shared directory, then read the records back."""
    archive = WarcArchive(spark, output or new_folder(spark, "warc"))
    archive.write(read_table(spark, data_dir, "pages"))
    return archive.records().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with regex span counts and digest."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    docs = read_table(spark, data_dir, "documents")
    pattern_spans = F.filter("found", lambda span: span.by_pattern)
    counts = [
        (
            _size_as_long(pattern_spans)
            - _size_as_long(array_remove(pattern_spans.kind, kind))
        ).alias(f"n_{kind}")
        for kind in pii_patterns.KINDS
    ]
    return docs.select("doc_id", detect_pii_spans().alias("found")).select(
        "doc_id",
        *counts,
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, prediction, and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = toxicity.learn_lexicon(docs, training_labels(spark, data_dir))
    held_out = _in_fold(5, 0).alias("held_out")
    scores = docs.select("doc_id", held_out, toxicity.toxicity(lexicon).alias("score"))
    return scores.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def token_report(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    return pieces.tokenize(
        read_table(spark, data_dir, "documents"), pieces.load_model(model_path)
    )


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's unigram and PPM log10 probability, holding out one of seven folds."""
    scores = ppm.train_and_score(
        read_table(spark, data_dir, "documents"), ~_in_fold(7, 2)
    )
    held_out = (~col("training")).alias("held_out")
    return scores.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_bytes",
    )


def exact_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its exact-duplicate group, ignoring whitespace."""
    return group_exact_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the lowest id among its near duplicates."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each document's words match benchmark text, and which items they match."""

    def compute_contamination() -> DataFrame:
        index = decontamination.build_index(read_table(spark, data_dir, "documents"))
        matches = decontamination.find_matches(
            index, read_table(spark, data_dir, "benchmark")
        )
        return decontamination.measure_contamination(index, matches)

    return save_result(spark, compute_contamination).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size_as_long("items").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _size_as_long("near_items").alias("n_near_items"),
    )


def line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after line deduplication, with counts of the removed lines."""
    deduped_df = dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select("row.doc_id", "text", "n_lines", "n_exact", "n_near")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels. One of five folds is held out to measure accuracy."""
    return read_table(spark, data_dir, "labels").filter(~_in_fold(5, 0))


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether a row belongs to ``fold``, using the CRC32 of its id modulo ``n_folds``."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _size_as_long(values: Column | str) -> Column:
    return size(values).cast("long")
