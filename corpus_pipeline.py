"""Five-stage pipeline that turns raw documents into training tokens using ``orderloom.llm``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last preserve every column of ``docs``.
Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from orderloom.llm import decontamination, line_dedup, pieces, simhash, toxicity
from orderloom.llm.corpus import read_table, materialize
from orderloom.llm.queries import training_labels
from orderloom.sources.workspace import new_folder, scratch_space


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon learned from the ``labels`` table.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    If there are no labels, all rows are kept.
    """
    return toxicity.drop_toxic(
        docs, toxicity.learn_lexicon(docs, training_labels(spark, sf_dir))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become blank.

    Texts that were already null or blank are preserved, as are exact duplicates of a retained row.
    ``n_chars``, if present, is recomputed for modified texts.
    """
    deduped_df = line_dedup.dedup_lines(docs)
    is_unchanged = col("n_exact") + col("n_near") == 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", when(is_unchanged, row.n_chars).otherwise(length("text"))
        )
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates.

    All texts without words form one cluster, and duplicate rows are collapsed to one.
    """
    return simhash.drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with an item in the ``benchmark`` table.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    Benchmark items without words never match.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece token IDs, then decode them as a round-trip check.

    Returns one row per input row. Null and empty texts produce no token IDs.
    """
    return pieces.tokenize(docs, pieces.load_model())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared workspace as Parquet."""
    output_dir = new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_space(spark):
            docs = materialize(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs
