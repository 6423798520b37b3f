"""Schema profiling and bulk insert of order documents received as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    regexp_count,
    sort_array,
    struct,
    try_variant_get,
    when,
    xxhash64,
)

from orderloom import schemas
from orderloom.functions.documents import nullify_non_finite_amounts
from orderloom.functions.json_values import (
    collect_path_types,
    conforms_to_type,
    parse_json,
)
from orderloom.functions.times import parse_time
from orderloom.operators.joins import (
    prefilter_by_keys,
    repartition_if_small,
    sparse_join,
)
from orderloom.schemas import DOCUMENT, LONG, TEXT, record
from orderloom.sources.store import OrderStore, working_copy
from orderloom.sources.tables import read_table
from orderloom.sources.versioned import Batch, VersionedTable
from orderloom.sources.workspace import DENSE_CODEC, save, save_result

_REJECTED_LINES_SCHEMA = record(line_id=LONG, _id=TEXT, reason=TEXT, json_text=TEXT)


def parse_documents(lines: DataFrame) -> DataFrame:
    """Parse ``json_text`` into documents, flagging invalid lines as ``malformed`` with no ``_id``.

    A valid document is a JSON object whose schema fields are absent, null or of the expected JSON
    type. Other fields are ignored. Unparseable timestamps become null and missing arrays empty.
    """
    value = col("value")
    is_document = (
        isnotnull(value) & ~is_variant_null(value) & conforms_to_type(value, DOCUMENT)
    )
    raw_schema = DOCUMENT.simpleString().replace(schemas.TIME.simpleString(), "string")
    parsed = lines.withColumn("value", parse_json("json_text")).withColumn(
        "found", when(is_document, try_variant_get(value, "$", raw_schema))
    )
    order = col("found.order")
    customer = col("found.customer")
    timestamps = (
        parse_time(order[name], decimals=6).alias(name) for name in schemas.ORDER_TIMES
    )
    customer_fields = (customer[name].alias(name) for name in schemas.CUSTOMER.names)
    documents = parsed.select(
        *lines.columns,
        isnull("found").alias("malformed"),
        "found._id",
        struct(order.status.alias("status"), *timestamps).alias("order"),
        struct(*customer_fields).alias("customer"),
        *(
            coalesce(f"found.{name}", array()).alias(name)
            for name in ("items", "payments")
        ),
    )
    return nullify_non_finite_amounts(documents)


def rejected_lines(store: OrderStore) -> VersionedTable:
    """Return the table of rejected import lines, each with its raw text and ``reason``."""
    return VersionedTable(
        store.spark, f"{store.root}/rejected_lines", _REJECTED_LINES_SCHEMA
    )


def import_lines(store: OrderStore, lines: DataFrame) -> DataFrame:
    """Insert the first document for each new id, and return each line's ``_id`` and ``outcome``.

    The outcome is the first that applies of ``malformed``, ``missing_id``, ``already_stored`` and
    ``duplicate_in_batch``, otherwise ``inserted``. Existing documents are never modified.
    """

    def insert_new_documents() -> DataFrame:
        staged = save(
            parse_documents(lines.select("line_id", "json_text")),
            compression=DENSE_CODEC,
        )
        stored_ids = prefilter_by_keys(store.read().select("_id"), staged, "_id")
        by_id = staged.dropna(subset="_id").groupBy("_id")
        first_lines = by_id.agg(
            F.min("line_id").alias("first"), (count("*") > 1).alias("repeated")
        )
        outcome = (
            when(col("malformed"), "malformed")
            .when(isnull("_id"), "missing_id")
            .when(col("stored"), "already_stored")
            .when(col("line_id") > col("first"), "duplicate_in_batch")
            .otherwise("inserted")
        )
        batch_ids = first_lines.join(
            stored_ids.withColumn("stored", lit(True)), "_id", "left"
        )
        # Only stored or duplicate ids need the join; a new, unique id cannot conflict.
        conflicting_ids = save(batch_ids.filter("stored OR repeated").drop("repeated"))
        hashed = staged.withColumn("hash", xxhash64("line_id", "json_text"))
        classified = sparse_join(hashed, conflicting_ids, "_id").withColumn(
            "outcome", outcome
        )
        is_new = col("outcome") == "inserted"

        # Identify the batch by a content hash so that logging rejects is idempotent across replays.
        digest = bit_xor("hash")
        batch_hash, reject_count, insert_count = classified.agg(
            digest, count_if(~is_new), count_if(is_new)
        ).first()
        if reject_count:
            rejected = classified.filter(~is_new).withColumnRenamed("outcome", "reason")
            rejected_lines(store).append(rejected, Batch(f"lines {batch_hash}"))
        if insert_count:
            store.append(classified.filter(is_new))
        return classified.select("line_id", "_id", "outcome")

    return save_result(store.spark, insert_new_documents)


def profile_json(lines: DataFrame) -> DataFrame:
    """Return the value count, line count and first line id per ``path`` and ``json_type``.

    Paths have the form ``$.items[].price``. A line of invalid JSON counts as one ``invalid`` value.
    """
    invalid = array(struct(lit("$").alias("path"), lit("invalid").alias("json_type")))
    bracket_count = regexp_count("json_text", lit(r"[\[{]"))
    path_types = when(isnull("value"), invalid).otherwise(
        collect_path_types(col("value"), bracket_count)
    )
    parsed = repartition_if_small(lines, "line_id").withColumn(
        "value", parse_json("json_text")
    )
    line_paths = parsed.select("line_id", sort_array(path_types).alias("own"))

    # Count lines by the last of each run in the sorted array, avoiding a distinct-count shuffle.
    next_entries = F.slice("own", 2, array_size("own")).alias("following")
    pairs = line_paths.select("line_id", inline(arrays_zip("own", next_entries)))
    return pairs.groupBy("own.path", "own.json_type").agg(
        count("*").alias("values_count"),
        count_if(~col("own").eqNullSafe(col("following"))).alias("lines_count"),
        F.min("line_id").alias("first_line_id"),
    )


def import_documents_json_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Insert incoming JSON documents and return each line's outcome with all stored documents."""
    store = working_copy(spark, data_dir, output)
    previous_manifest = store.table.manifest()
    outcomes = import_lines(store, read_table(spark, data_dir, "incoming_documents"))
    is_new = col("outcome") == "inserted"
    # Imports only append directories, so documents in existing ones can skip the outcome join.
    added = store.rows(store.table.manifest().without(previous_manifest)).select(
        *DOCUMENT.names
    )
    existing = store.rows(previous_manifest).select(
        *DOCUMENT.names, lit("kept").alias("outcome")
    )
    inserted = added.join(outcomes.filter(is_new), "_id", "left")
    stored = inserted.unionByName(existing, allowMissingColumns=True)
    return outcomes.filter(~is_new).unionByName(stored, allowMissingColumns=True)


def profile_json_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field paths and types of incoming JSON to detect schema drift before a load."""
    return profile_json(read_table(spark, data_dir, "incoming_documents"))
