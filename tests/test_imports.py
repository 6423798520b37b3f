"""Compare JSON imports with Python's JSON parser. The malformed lines are synthetic test data."""

import json
import math
import re
from collections import defaultdict
from contextlib import suppress
from datetime import datetime

import pytest
from pyspark.sql.types import ArrayType, StructType

from orderloom.cli import main
from orderloom.plans import imports
from orderloom.plans.exports import export_documents_json_job
from orderloom.schemas import DOCUMENT, INT, TEXT, TIME
from orderloom.sources.store import OrderStore
from orderloom.sources.tables import read_table
from orderloom.statements import with_views
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql

INVALID = object()
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
JSON_TYPES |= {int: "number", float: "number", object: "invalid"}
DATASET_FIXTURES = [("spark", "sample_dir"), ("strained", "awkward_dir")]


def parse_json(text):
    def reject_duplicate_keys(pairs):
        assert len(dict(pairs)) == len(pairs)
        return dict(pairs)

    with suppress(AssertionError, TypeError, ValueError):
        return json.loads(
            text, object_pairs_hook=reject_duplicate_keys, parse_constant=int
        )
    return INVALID


def cast_value(value, data_type):
    if value is None:
        return None
    if isinstance(data_type, StructType):
        assert isinstance(value, dict)
        return tuple(
            cast_value(value.get(field.name), field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        assert isinstance(value, list)
        return tuple(cast_value(element, data_type.elementType) for element in value)
    assert JSON_TYPES[type(value)] == (
        "string" if data_type in (TEXT, TIME) else "number"
    )
    if data_type == INT:
        assert -(2**31) <= value < 2**31 and value == int(value)
    if data_type != TIME:
        return value if data_type == TEXT or math.isfinite(value) else None
    with suppress(ValueError):
        is_date_text = re.fullmatch(
            r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?", value
        )
        return is_date_text and datetime.fromisoformat(value)


def parse_document(text):
    with suppress(AssertionError, TypeError):
        _id, order, customer, items, payments = cast_value(parse_json(text), DOCUMENT)
        return (
            _id,
            order or (None,) * 5,
            customer or (None,) * 5,
            items or (),
            payments or (),
        )


def iter_json_paths(value, path="$"):
    yield path, JSON_TYPES[type(value)]
    if isinstance(value, dict):
        for name, member in value.items():
            yield from iter_json_paths(member, f"{path}.{name}")
    elif isinstance(value, list):
        for element in value:
            yield from iter_json_paths(element, f"{path}[]")


def read_incoming_documents(data_dir):
    return sorted(to_sorted_rows(run_sql("FROM incoming_documents", data_dir)))


@pytest.mark.parametrize(("session", "tables"), DATASET_FIXTURES)
def test_import_reports_outcome_for_each_line(request, session, tables):
    spark, data_dir = map(request.getfixturevalue, (session, tables))
    stored_rows = to_sorted_rows(run_sql(with_views("FROM store"), data_dir))
    expected = [(None, _id, "kept", *fields) for _id, *fields in stored_rows]
    reject_reasons = {None: "missing_id"} | {
        row[0]: "already_stored" for row in stored_rows
    }
    for line_id, text in read_incoming_documents(data_dir):
        _id, *fields = parse_document(text) or [None]
        if _id in reject_reasons:
            expected.append(
                (
                    line_id,
                    _id,
                    reject_reasons[_id] if fields else "malformed",
                    *[None] * 4,
                )
            )
        else:
            expected.append((line_id, _id, "inserted", *fields))
            reject_reasons[_id] = "duplicate_in_batch"

    result_df = imports.import_documents_json_job(spark, data_dir)
    actual = to_sorted_rows(result_df)
    assert result_df.columns == ["line_id", "_id", "outcome", *DOCUMENT.names[1:]]
    assert len({row[2] for row in expected}) == 6
    assert (set(actual), len(actual)) == (set(expected), len(expected))


@pytest.mark.parametrize(("session", "tables"), DATASET_FIXTURES)
def test_profile_counts_every_path_at_any_depth(request, session, tables):
    spark, data_dir = map(request.getfixturevalue, (session, tables))
    line_ids_by_path_and_type = defaultdict(list)
    for line_id, text in read_incoming_documents(data_dir):
        for key in iter_json_paths(parse_json(text)):
            line_ids_by_path_and_type[key].append(line_id)
    expected = [
        (*key, len(ids), len(set(ids)), min(ids))
        for key, ids in line_ids_by_path_and_type.items()
    ]
    assert sorted(
        to_sorted_rows(imports.profile_json_documents_job(spark, data_dir))
    ) == sorted(expected)


def test_import_preserves_rejected_text_and_is_idempotent(spark, awkward_dir, tmp_path):
    store = OrderStore(spark, tmp_path)
    lines_df = read_table(spark, awkward_dir, "incoming_documents")
    rejected_df = imports.import_lines(store, lines_df).filter("outcome != 'inserted'")
    manifest_before = store.table.manifest()
    for replay_df in (lines_df, lines_df.limit(0)):
        imports.import_lines(store, replay_df)
    assert store.table.manifest() == manifest_before
    assert_same_rows(
        imports.rejected_lines(store).read(), rejected_df.join(lines_df, "line_id")
    )


def test_export_can_be_imported_via_cli(spark, awkward_dir, tmp_path):
    exported_df = export_documents_json_job(
        spark, awkward_dir, output=str(tmp_path / "export")
    )
    main(
        [
            "import",
            "--source",
            f"{tmp_path}/export/current",
            "--store",
            f"{tmp_path}/store",
        ]
    )
    assert_same_rows(OrderStore(spark, tmp_path / "store").read(), exported_df)
