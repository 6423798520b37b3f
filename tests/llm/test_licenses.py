import pytest

from orderloom.llm import queries, statements
from orderloom.llm.license_templates import NOTICES, LicenseTemplate, name_template
from orderloom.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_agrees_with_sql,
    documents,
    sort_rows,
    split_words,
)

WORDS = [f"w{i}" for i in range(40)]
TEMPLATES = [
    LicenseTemplate("long", "long", " ".join(WORDS), 0.8),
    name_template("mit", "MIT License"),
]
CASES = {
    "a copy": (["x", *WORDS, "y"], [(1, 41, 1.0)]),
    "two copies in a row": (WORDS * 2, [(0, 40, 1.0), (40, 80, 1.0)]),
    "a changed word": ([*WORDS[:20], "x", *WORDS[21:]], [(0, 40, 39 / 40)]),
    "added words": ([*WORDS[:20], *"abcd", *WORDS[20:]], [(0, 44, 36 / 40)]),
    "dropped words": (WORDS[:10] + WORDS[13:25] + WORDS[27:], [(0, 35, 35 / 40)]),
    "as many edits as allowed": (WORDS[:16] + WORDS[24:], [(0, 32, 0.8)]),
    "one edit too many": (WORDS[:10] + WORDS[15:25] + WORDS[29:], []),
    "only half": (WORDS[:20], []),
    "halves swapped": (WORDS[20:] + WORDS[:20], []),
    "a copy after an endless fragment": (
        WORDS[:3] * 20_000 + WORDS,
        [(60_000, 60_040, 1.0)],
    ),
    "adjoining names": (["MIT-license,", "mit", "LICENSE"], [(0, 2, 1.0), (2, 4, 1.0)]),
    "a name inside words": (["submit", "license", "mit", "licenses", "mit"], []),
    "the end of another text's name": (["license"], []),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [
        (doc_id, " ".join(words)) for doc_id, (words, _) in enumerate(CASES.values())
    ]
    results = scan_licenses(documents(spark, rows).coalesce(1), TEMPLATES).collect()
    return {list(CASES)[row.doc_id]: row.matches for row in results}


@pytest.mark.parametrize("case", CASES)
def test_spans_and_similarities(scanned, case):
    actual = [
        (match.start, match.end, pytest.approx(match.similarity))
        for match in scanned[case]
    ]
    assert actual == CASES[case][1]


def test_detects_all_default_notices_with_minor_edits(spark):
    edited = [
        [*words[:9], "indeed", *words[9:]]
        for words in (split_words(t.text) for t in NOTICES)
    ]
    rows = [(doc_id, "\n# ".join(words).upper()) for doc_id, words in enumerate(edited)]
    for row in scan_licenses(documents(spark, rows)).collect():
        assert NOTICES[row.doc_id].name in [match.template for match in row.matches]


def test_edge_case_and_duplicate_rows_each_return_one_result(strained):
    rows = [
        *EDGE_CASE_ROWS,
        *[(1, "the MIT License")] * 2,
        (None, "apache license " * 3_000),
    ]
    actual = scan_licenses(documents(strained, rows)).collect()
    expected = [
        (id_, len(split_words(text)), split_words(text).count("license"))
        for id_, text in rows
    ]
    assert sort_rows((*row[:2], len(row.matches)) for row in actual) == sort_rows(
        expected
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(documents(spark, []), [name_template("none", "...")])


def test_report_matches_sql(spark, sample_dir):
    report = queries.license_report(spark, sample_dir)
    assert_agrees_with_sql(report, statements.LICENSE_NAMES_SQL, sample_dir)
    for row in report.collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert row.score == bool(row.labels)
