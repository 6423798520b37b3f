import zlib

import pytest

from orderloom.llm import queries
from orderloom.llm.folding import TextFolder
from orderloom.llm.toxicity import Lexicon, density, drop_toxic, learn_lexicon, toxicity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    stored_rows,
    collect_checked_rows,
)

# The insults and their obfuscated variants are synthetic test data.
LEXICON = Lexicon({"idiot": 1, "idio*": 0.25, "trash": 0.5, "get lost": 2, "crétin": 4})
WEIGHTS = {
    "You IDIOT!!": 1,
    "1d10t, \u0456d\u0456\u043et, ｉｄｉｏｔ, id\u200biot, id!ot, ídiót": 6,
    "idiotic": 0.25,
    "tra$h tr@sh trash$$$ @trash": 2,
    "ultrash trashy": 0,
    "the trash can is trash": 0.5,
    "Get...   lost": 2,
    "get": 0,
    "lost": 0,
    "cre\u0301tin cretin": 4,
    "": 0,
}


def test_folding_keeps_numbers_and_one_line_per_text():
    assert TextFolder().fold(["H3y,\n455 a55", "", "!"]) == " hey 455 ass \n \n \n"


def test_density_is_matched_weight_over_length(spark):
    docs_df = documents(spark, list(enumerate(WEIGHTS))).coalesce(1)
    actual = dict(docs_df.select("text", density(LEXICON)).collect())
    lines = TextFolder().fold(list(WEIGHTS)).split("\n")
    for (text, weight), line in zip(WEIGHTS.items(), lines):
        assert actual[text] == pytest.approx(weight / (len(line.split()) + 100)), text


def test_single_insult_drops_short_text_but_not_long_text(spark):
    clean_rows = [(1, "word " * 5_000 + "idiot"), *EDGE_CASE_ROWS]
    docs_df = documents(
        spark, [*clean_rows, (2, "idiot"), (None, "word " * 5_000 + "idiot " * 40)]
    )
    assert collect_checked_rows(drop_toxic(docs_df, LEXICON)) == sort_rows(clean_rows)


def test_learn_lexicon_selects_predictive_terms(strained):
    rows = [
        (n, f"common w{n} " + ("zorp" if n % 4 == 0 else "fine")) for n in range(60)
    ]
    label_rows = [(n, int(n % 4 == 0)) for n in range(60)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 1),
    ]
    labels_df = strained.createDataFrame(label_rows, "doc_id long, toxic int")
    lexicon = learn_lexicon(documents(strained, rows + EDGE_CASE_ROWS), labels_df)
    assert list(lexicon.weights) == ["zorp"]
    scores_df = documents(strained, [(1, "Z0RP"), (2, "common"), (3, None)]).select(
        toxicity(lexicon)
    )
    assert [round(row[0]) for row in scores_df.collect()] == [1, 0, 0]


@pytest.mark.parametrize(
    ("rows", "marks"), [([], []), (EDGE_CASE_ROWS, [(9004, 1), (9005, 1)])]
)
def test_drops_no_rows_without_labels_for_both_classes(spark, rows, marks):
    docs_df = documents(spark, rows)
    labels_df = spark.createDataFrame(marks, "doc_id long, toxic int")
    lexicon = learn_lexicon(docs_df, labels_df, exceptions=())
    assert collect_checked_rows(drop_toxic(docs_df, lexicon)) == sort_rows(rows)


def test_holdout_precision_and_recall_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(stored_rows(data_dir, "labels", ("doc_id", "toxic")))
    holdout_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    training_ids = {
        row.doc_id for row in queries.training_labels(spark, data_dir).collect()
    }
    assert training_ids == labels.keys() - holdout_ids
    report = queries.toxicity_report(spark, data_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in report
    )
    holdout_rows = [row for row in report if row.held_out and row.doc_id in labels]
    assert {row.doc_id for row in holdout_rows} == holdout_ids
    true_positives = sum(row.predicted and labels[row.doc_id] for row in holdout_rows)
    assert true_positives >= 0.85 * sum(labels[row.doc_id] for row in holdout_rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in holdout_rows)
