"""Running sums, lag and lead over groups that are too large for one task.

A window sends each group to a single task. ``sliced_window`` instead range-partitions the rows
into evenly sized slices and evaluates the window within each. Where a group spans a slice
boundary, the slice gets a placeholder row on that side: a copy of the adjacent row holding the
sums of all the group's rows beyond the boundary. Standard window functions then return the same
values as they would over the whole group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc,
    collect_list,
    desc,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from orderloom.operators.joins import get_shuffle_partitions

WindowColumns = Callable[[WindowSpec], dict[str, Column]]

_MAX_SLICES = 10_000
_SAMPLES_PER_SLICE = 20
_SLICE_COLUMN = "_slice"
_PLACEHOLDER_COLUMN = "_stand_in"


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Set an ordered window's frame to the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def sliced_window(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    columns: WindowColumns,
    summed: Sequence[str] = (),
) -> DataFrame:
    """Add ``columns(window)`` as if partitioned by ``group`` and sorted ascending by ``order``.

    Supports running or total sums of the ``summed`` columns, and ``lag`` and ``lead`` with an
    offset of one on any other column. ``order`` must be unique within a group. An empty ``group``
    treats all rows as one group. ``df`` is evaluated several times, so it should be a scan or
    a checkpoint.
    """
    boundaries, num_boundaries, is_split = _sample_boundaries(df, group, order)
    slice_index = _find_slice_index(struct(*group, *order), boundaries, num_boundaries)
    sliced = df.withColumn(_SLICE_COLUMN, when(is_split, slice_index).otherwise(0))
    placeholders = _build_placeholder_rows(
        sliced.filter(is_split), group, order, summed
    )
    return (
        sliced.unionByName(
            placeholders.withColumn(_PLACEHOLDER_COLUMN, lit(True)),
            allowMissingColumns=True,
        )
        .withColumns(columns(Window.partitionBy(*group, _SLICE_COLUMN).orderBy(*order)))
        .filter(isnull(_PLACEHOLDER_COLUMN))
        .drop(_SLICE_COLUMN, _PLACEHOLDER_COLUMN)
    )


def _sample_boundaries(
    df: DataFrame, group: Sequence[str], order: Sequence[str]
) -> tuple[Column, int, Column]:
    """Return sampled boundaries for even slices, their count, and a predicate for split groups."""
    keys = df.select(*group, *order)
    group_hash = xxhash64(lit(0), *group)
    num_slices = min(4 * get_shuffle_partitions(df.sparkSession), _MAX_SLICES)
    sample = keys.sample(
        min(1.0, num_slices * _SAMPLES_PER_SLICE / max(keys.count(), 1)), seed=0
    )
    key = struct(*keys.columns).alias("key")
    sampled_keys = collect_list(struct(key, group_hash.alias("hash")))
    split_points = F.filter(
        sort_array(sampled_keys), lambda _, index: index % _SAMPLES_PER_SLICE == 1
    )
    boundaries_json, hashes = sample.agg(
        to_json(split_points["key"]), split_points["hash"]
    ).first()
    # JSON drops microseconds, which is safe because any ascending boundaries give exact results.
    boundaries = sort_array(from_json(lit(boundaries_json), ArrayType(keys.schema)))
    return boundaries, len(hashes), group_hash.isin(set(hashes))


def _find_slice_index(key: Column, boundaries: Column, num_boundaries: int) -> Column:
    """Count the boundaries at or below ``key`` using binary search."""
    steps = [1 << bit for bit in reversed(range(num_boundaries.bit_length() or 1))]
    return aggregate(
        lit(steps),
        lit(0),
        lambda acc, step: acc
        + when(get(boundaries, acc + step - 1) <= key, step).otherwise(0),
    )


def _build_placeholder_rows(
    split_rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    summed: Sequence[str],
) -> DataFrame:
    other_cols = [
        name
        for name in split_rows.columns
        if name not in {*group, *order, *summed, _SLICE_COLUMN}
    ]
    row = struct(*order, *other_cols)
    slice_stats = split_rows.groupBy(*group, _SLICE_COLUMN).agg(
        F.min(row).alias("_first"),
        F.max(row).alias("_last"),
        *(F.sum(name).alias(name) for name in summed),
    )

    def build_placeholder(boundary_row_col: str, sort_order: Column) -> Column:
        window = Window.partitionBy(*group).orderBy(sort_order)
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return struct(
            lag(boundary_row_col).over(window).alias("_row"),
            *(F.sum(name).over(preceding_frame).alias(name) for name in summed),
        )

    placeholders = array(
        build_placeholder("_last", asc(_SLICE_COLUMN)),
        build_placeholder("_first", desc(_SLICE_COLUMN)),
    )
    return (
        slice_stats.select(*group, _SLICE_COLUMN, placeholders.alias("_sides"))
        .select(*group, _SLICE_COLUMN, inline("_sides"))
        .filter(isnotnull("_row"))
        .select(*group, _SLICE_COLUMN, "_row.*", *summed)
    )
