import random
from os.path import commonprefix

import pytest

from orderloom.llm import queries
from orderloom.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    COLLIDING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    random_text,
    stored_rows,
)


def within_edit_distance(left, right, edits):
    if left == right or abs(len(left) - len(right)) > edits or not edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    edit_offsets = [(1, 1), (1, 0), (0, 1)]
    return any(
        within_edit_distance(left[prefix_len + a :], right[prefix_len + b :], edits - 1)
        for a, b in edit_offsets
    )


def reference_dedup(rows, edits):
    seen_by_length = {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        output_lines = []
        n_exact = 0
        n_near = 0
        for line in lines:
            lengths = range(len(line) - edits, len(line) + edits + 1)
            candidates = [
                other for length in lengths for other in seen_by_length.get(length, ())
            ]
            if not line.strip(" \t\r\x0b\x0c"):
                output_lines.append(line)
                continue
            if line in candidates:
                n_exact += 1
            elif any(within_edit_distance(line, other, edits) for other in candidates):
                n_near += 1
            else:
                output_lines.append(line)
            seen_by_length.setdefault(len(line), set()).add(line)
        yield doc_id, "\n".join(output_lines), len(lines), n_exact, n_near


def results(spark, rows, edits=1):
    deduplicated = dedup_lines(documents(spark, rows), edits).collect()
    assert all(list(result.row[2:]) == COLLIDING_COLUMNS for result in deduplicated)
    return sort_rows((result.row.doc_id, *result[1:]) for result in deduplicated)


def make_near_duplicate_corpus(seed):
    """Generate documents with clusters of near-duplicate lines, some about 1-2 chunks long."""
    rng = random.Random(seed)
    lines = [random_text(rng, "abé𝒳 ", 6, glue="") for _ in range(60)]
    lines += ["".join(rng.choices("abcé𝒳", k=n)) for n in (31, 32, 33, 64, 65, 150) * 4]
    for _ in range(400):
        line = rng.choice(lines[40:])
        for _ in range(rng.randint(0, 3)):
            pos = rng.choice([0, 31, 32, len(line), rng.randint(0, len(line))])
            inserted = rng.choice(["", "a", "𝒳"])
            n_deleted = rng.randint(0, 1)
            line = line[:pos] + inserted + line[pos + n_deleted :]
        lines.append(line)
    rng.shuffle(lines)
    return [(70 - i, "\n".join(lines[i::90])) for i in range(90)]


@pytest.mark.parametrize(
    ("session", "edits"), [("spark", 0), ("strained", 1), ("spark", 2)]
)
def test_dedup_matches_brute_force(request, session, edits):
    rows = make_near_duplicate_corpus(edits)
    expected = sort_rows(reference_dedup(rows, edits))
    assert results(request.getfixturevalue(session), rows, edits) == expected
    assert any(row[-1] for row in expected) == bool(edits)


def test_known_examples_and_edge_cases(spark):
    long_line = "".join(random.Random(0).choices("abcdé", k=60_000))
    rows = [
        (1, "abcd\n\nabdc\nabcd\n"),
        (2, "abxd\n\nzbxd\nfresh"),
        (3, long_line),
        (4, long_line[:45_000] + long_line[45_001:]),
    ]
    unchanged_rows = [
        (doc_id, text, (text or "").count("\n") + 1, 0, 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert results(spark, rows + EDGE_CASE_ROWS) == sort_rows(
        [
            (1, "abcd\n\nabdc\n", 5, 1, 0),
            (2, "\nfresh", 4, 0, 2),
            (3, long_line, 1, 0, 0),
            (4, "", 1, 0, 1),
            *unchanged_rows,
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert results(spark, []) == []


def test_report_matches_brute_force(spark, sample_dir):
    expected = reference_dedup(stored_rows(sample_dir), edits=1)
    assert sort_rows(queries.line_report(spark, sample_dir).collect()) == sort_rows(
        expected
    )
