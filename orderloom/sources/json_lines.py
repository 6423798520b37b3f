"""Read and write order documents as JSON lines, the import/export format of document databases."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct

from orderloom.functions.documents import nullify_non_finite_amounts
from orderloom.schemas import DOCUMENT
from orderloom.sources.files import Folder

_CURRENT = "current"
_MARKER = "_orderloom"
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_json_lines(documents: DataFrame, root: str) -> str:
    """Replace ``<root>/current`` with one JSON object per document and return that path.

    Null fields are written explicitly and timestamps keep microsecond precision. JSON has no NaN
    or infinity, so such amounts become null. The previous export stays current until the new one
    is complete, and is then archived as ``<root>/_earlier-<id>``, which readers skip and a
    retention job may remove.
    """
    folder = Folder(documents.sparkSession, root)
    run_id = uuid.uuid4().hex
    current_exists = bool(folder.names(_CURRENT))
    if current_exists and not folder.names(f"{_CURRENT}/{_MARKER}"):
        raise FileExistsError(f"{folder.path}/{_CURRENT} is not an earlier export")
    staging_name = f"_draft-{run_id}"
    nullify_non_finite_amounts(documents).write.options(**_WRITE_OPTIONS).json(
        f"{folder.path}/{staging_name}"
    )
    Folder(documents.sparkSession, f"{folder.path}/{staging_name}").publish_text(
        _MARKER, run_id
    )
    if current_exists:
        folder.rename(_CURRENT, f"_earlier-{run_id}")
    folder.rename(staging_name, _CURRENT)
    return current_export(documents.sparkSession, root)


def current_export(spark: SparkSession, root: str) -> str:
    """Return the path of the latest complete export under ``root``."""
    folder = Folder(spark, root)
    if not folder.names(_CURRENT):
        raise FileNotFoundError(f"nothing has been exported to {root}")
    return f"{folder.path}/{_CURRENT}"


def read_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents with the declared schema, failing on any line that does not conform."""
    return spark.read.schema(DOCUMENT).json(folder, mode="FAILFAST")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of a file or folder as ``json_text``, with an increasing ``line_id``.

    IDs are not consecutive. Files are ordered by name.
    """
    sort_keys = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    ]
    lines = (
        spark.read.text(path)
        .select(struct(*sort_keys).alias("place"), "value")
        .orderBy("place")
    )
    return lines.select(monotonically_increasing_id(), "value").toDF(
        "line_id", "json_text"
    )
