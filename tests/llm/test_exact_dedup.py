import hashlib
import random
import re
from collections import defaultdict

import pytest

from orderloom.llm import queries, statements
from orderloom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_frequent_groups,
    group_exact_duplicates,
    text_digest,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_agrees_with_sql,
    documents,
    sort_rows,
    random_text,
    collect_checked_rows,
)

_GENERATOR = random.Random(1)
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (doc_id, "hot" + " \n"[doc_id % 2] * (1 + doc_id % 3) + "text")
        for doc_id in range(100)
    ),
    *(
        (doc_id, random_text(_GENERATOR, "aA \t\x0c", 4, glue=""))
        for doc_id in range(100, 300)
    ),
]


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        normalized = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups[hashlib.sha256(normalized.encode()).hexdigest()].append((doc_id, text))
    return groups


@pytest.mark.parametrize("support", [1e-4, 0.05, 0.9])
def test_groups_are_independent_of_support_threshold(spark, support):
    expected = [
        (doc_id, min(member[0] for member in members), len(members), digest)
        for digest, members in group_duplicates(ROWS).items()
        for doc_id, _ in members
    ]
    assert sort_rows(
        group_exact_duplicates(documents(spark, ROWS), support).collect()
    ) == sort_rows(expected)


def test_only_verified_frequent_digests_are_broadcast(spark):
    digests = documents(spark, ROWS).select("doc_id", text_digest().alias("digest"))
    frequent_groups = find_frequent_groups(digests, support=0.25).select(
        "keep_id", "group_size"
    )
    assert frequent_groups.collect() == [(0, 100)]


def test_keeps_one_full_row_per_duplicate_group(spark):
    expected = [
        min(members, key=lambda row: row[0])
        for members in group_duplicates(ROWS).values()
    ]
    assert collect_checked_rows(
        drop_exact_duplicates(documents(spark, ROWS), support=0.05)
    ) == sort_rows(expected)


def test_keep_id_prefers_non_null_ids(spark):
    docs = documents(spark, [(None, "x"), (5, "x")])
    assert [row.keep_id for row in group_exact_duplicates(docs).collect()] == [5, 5]


def test_empty_input_returns_no_groups(spark):
    assert group_exact_duplicates(documents(spark, [])).collect() == []


def test_report_matches_sql(spark, sample_dir):
    report = queries.exact_copy_report(spark, sample_dir)
    assert_agrees_with_sql(report, statements.EXACT_DUPLICATES_SQL, sample_dir)
