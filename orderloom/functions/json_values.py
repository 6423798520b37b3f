"""Strict JSON parsing and type validation using Spark's variant type.

Spark's schema-based reader accepts single quotes, NaN, duplicate keys and trailing text, and
coerces numbers to strings. This module treats those cases as invalid JSON or type mismatches.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    concat,
    concat_ws,
    flatten,
    forall,
    get,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_from_arrays,
    md5,
    schema_of_variant,
    sequence,
    struct,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from orderloom.schemas import AMOUNT, INT

_NODES_TYPE = "array<struct<path: string, value: variant>>"
_VALUES_TYPE = "array<struct<path: string, json_type: string>>"


def parse_json(text: Column | str) -> Column:
    """Parse exactly one RFC 8259 value with no duplicate keys; return null for any other input."""
    # The parser ignores trailing text. To detect it, wrap the input in an array with its own hash
    # as a sentinel, which the input cannot contain, and check that both elements are parsed.
    sentinel = md5(text)
    wrapped = _array_elements(
        try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))
    )

    def unwrap(elements: Column) -> Column:
        is_valid = (array_size(elements) == 2) & (
            get(elements, 1).try_cast("string") == sentinel
        )
        return when(is_valid, get(elements, 0))

    return transform(array(wrapped), unwrap)[0]


def conforms_to_type(value: Column, data_type: DataType) -> Column:
    """Check that a value and its declared fields are missing, null or match ``data_type``.

    Integer types accept any 32-bit whole number, including ``2.0``. Timestamps accept any string.
    """
    if isinstance(data_type, StructType):
        field_checks = (
            conforms_to_type(
                try_variant_get(value, f"$.{field.name}", "variant"), field.dataType
            )
            for field in data_type
        )
        is_valid = reduce(
            and_, field_checks, isnotnull(try_variant_get(value, "$", "struct<>"))
        )
    elif isinstance(data_type, ArrayType):
        is_valid = forall(
            _array_elements(value),
            lambda element: conforms_to_type(element, data_type.elementType),
        )
    elif data_type == INT:
        is_integer = value.try_cast("int") == value.try_cast("double")
        is_valid = (_scalar_type(value) == "number") & is_integer
    else:
        is_valid = _scalar_type(value) == (
            "number" if data_type == AMOUNT else "string"
        )
    return is_valid.eqNullSafe(True) | isnull(value) | is_variant_null(value)


def collect_path_types(value: Column, max_depth: Column) -> Column:
    """Collect each node's ``path`` and ``json_type`` breadth-first, down to ``max_depth``."""

    def make_node(path: Column, node_value: Column) -> Column:
        return struct(path.alias("path"), node_value.alias("value"))

    def expand_node(node: Column) -> Column:
        members = _object_entries(node.value)
        elements = _array_elements(node.value)
        return node.withField("members", members).withField("elements", elements)

    def get_path_type(node: Column) -> Column:
        json_type = when(isnotnull(node.members), "object")
        json_type = json_type.when(isnotnull(node.elements), "array")
        return struct(
            node.path, json_type.otherwise(_scalar_type(node.value)).alias("json_type")
        )

    def get_children(parent: Column) -> Column:
        member_nodes = transform(
            parent.members,
            lambda entry: make_node(
                concat_ws(".", parent.path, entry.key), entry.value
            ),
        )
        element_path = concat(parent.path, lit("[]"))
        element_nodes = transform(
            parent.elements, lambda element: make_node(element_path, element)
        )
        return coalesce(member_nodes, element_nodes, array())

    def descend(state: Column, _: Column) -> Column:
        def visit_level(level: Column) -> Column:
            path_types = concat(
                state.found, transform(level, get_path_type).cast(_VALUES_TYPE)
            )
            return make_state(flatten(transform(level, get_children)), path_types)

        next_state = transform(array(transform(state.level, expand_node)), visit_level)[
            0
        ]
        return when(array_size(state.level) > 0, next_state).otherwise(state)

    def make_state(level: Column, path_types: Column) -> Column:
        return struct(
            level.cast(_NODES_TYPE).alias("level"),
            path_types.cast(_VALUES_TYPE).alias("found"),
        )

    initial_state = make_state(array(make_node(lit("$"), value)), array())
    return aggregate(sequence(lit(0), max_depth), initial_state, descend).found


def _object_entries(value: Column) -> Column:
    return map_entries(try_variant_get(value, "$", "map<string, variant>"))


def _array_elements(value: Column) -> Column:
    return try_variant_get(value, "$", "array<variant>")


def _scalar_type(value: Column) -> Column:
    json_types = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    json_types |= dict.fromkeys(["BIGINT", "DECIMAL", "DOUBLE"], "number")
    type_map = map_from_arrays(lit(list(json_types)), lit(list(json_types.values())))
    return type_map[substring_index(schema_of_variant(value), "(", 1)]
