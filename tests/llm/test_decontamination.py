import random

import pytest

from orderloom.llm import queries, statements
from orderloom.llm.decontamination import (
    build_index,
    drop_contaminated,
    find_matches,
    measure_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_agrees_with_sql,
    documents,
    sort_rows,
    random_text,
    collect_checked_rows,
    split_words,
)

_GENERATOR = random.Random(3)
_VOCABULARY = ["a", "A,", "a", "b", "c", "é", "É"]
ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, random_text(_GENERATOR, _VOCABULARY, 14)) for doc_id in range(150)),
]
ITEMS = [
    *(
        (item_id, random_text(_GENERATOR, _VOCABULARY, 7) + " b c")
        for item_id in range(8, 14)
    ),
    (10, "a a a a"),
    (20, None),
    (21, "?!"),
    (22, "twice"),
    (23, "words that no document has"),
    (None, "has no id"),
]


def benchmark(spark, items):
    rows = [(*item, 1) for item in items]
    return spark.createDataFrame(rows, "item_id long, text string, words int")


def find_occurrences(text, n, slop):
    words = split_words(text)
    for item_id, item_text in ITEMS:
        item_words = split_words(item_text)
        for ngram in {
            tuple(item_words[i : i + n]) for i in range(max(len(item_words) - n + 1, 1))
        }:
            for start in (i for i, word in enumerate(words) if ngram[:1] == (word,)):
                end = start
                for word in ngram:
                    end = (words + [word] * (n + slop + 1)).index(word, end) + 1
                if end <= len(words) and end - start - len(ngram) <= slop:
                    yield item_id and str(item_id), start, end, end - start - len(ngram)


@pytest.fixture(scope="module")
def index(strained):
    return build_index(documents(strained, ROWS), segment_bytes=5_000)


@pytest.mark.parametrize(("slop", "windows_per_pass"), [(0, 1_000), (2, 12)])
def test_matches_and_totals_equal_brute_force(strained, index, slop, windows_per_pass):
    matches = find_matches(index, benchmark(strained, ITEMS), 4, slop, windows_per_pass)
    expected = [
        (doc_id, list(find_occurrences(text, 4, slop)), text) for doc_id, text in ROWS
    ]
    actual = matches.select("doc.doc_id", "item_id", "start", "end", "gaps").collect()
    assert sort_rows(actual) == sort_rows(
        (id_, *hit) for id_, hits, _ in expected for hit in hits
    )

    totals = []
    for doc_id, hits, text in expected:
        positions = {
            pos for _, start, end, gaps in hits if not gaps for pos in range(start, end)
        }
        exact_ids = {item_id for item_id, _, _, gaps in hits if item_id and not gaps}
        near_ids = {item_id for item_id, *_ in hits if item_id} - exact_ids
        totals.append(
            (
                doc_id,
                len(split_words(text)),
                len(positions),
                sorted(exact_ids),
                sorted(near_ids),
            )
        )
    assert sort_rows(measure_contamination(index, matches).collect()) == sort_rows(
        totals
    )


def test_drops_only_documents_with_ten_consecutive_matching_words(spark):
    words = [f"w{i}" for i in range(12)]
    clean_rows = [
        (1, " ".join(words[:9])),
        (2, " ".join([*words[:6], "x", *words[6:]])),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(
        spark, [*clean_rows, (3, "-".join(words[2:]).upper()), (None, " ".join(words))]
    )
    filtered_docs = drop_contaminated(docs, benchmark(spark, [(1, " ".join(words))]))
    assert collect_checked_rows(filtered_docs) == sort_rows(clean_rows)


def test_empty_tables_have_no_matches(strained, index):
    assert find_matches(index, benchmark(strained, [])).collect() == []
    empty_index = build_index(documents(strained, []))
    matches = find_matches(empty_index, benchmark(strained, ITEMS))
    assert measure_contamination(empty_index, matches).collect() == []


def test_report_matches_sql(spark, sample_dir):
    report = queries.contamination_report(spark, sample_dir)
    assert_agrees_with_sql(report, statements.EXACT_CONTAMINATION_SQL, sample_dir)
