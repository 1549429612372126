"""Loading the input tables by name, with declared schemas for the ledger tables.

Each table is a Parquet dataset ``{data_dir}/{name}.parquet``. The ledger tables
(configs, jobs, trace, receipts, checkpoint logs, landed rows) are read with the
schema declared here, so a file with drifted types fails loudly instead of being
silently re-typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OPTION_LIST = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])
)

SCHEMAS: dict[str, T.StructType] = {
    "source_configs": T.StructType(
        [
            T.StructField("config_id", T.LongType()),
            T.StructField("requested_at", T.TimestampType()),
            T.StructField("format", T.StringType()),
            T.StructField("options", OPTION_LIST),
        ]
    ),
    "format_names": T.StructType(
        [
            T.StructField("format_id", T.IntegerType()),
            T.StructField("short_name", T.StringType()),
            T.StructField("class_name", T.StringType()),
            T.StructField("role", T.StringType()),
            T.StructField("options", OPTION_LIST),
        ]
    ),
    "sink_jobs": T.StructType(
        [
            T.StructField("job_id", T.StringType()),
            T.StructField("kind", T.StringType()),
            T.StructField("sink", T.StringType()),
            T.StructField("mode", T.StringType()),
            T.StructField("input_schema", T.StringType()),
            T.StructField("checkpoint", T.StringType()),
            T.StructField("resumed_from", T.StringType()),
            T.StructField("config_id", T.LongType()),
            T.StructField("started_at", T.TimestampType()),
            T.StructField("stopped_at", T.TimestampType()),
        ]
    ),
    "trace_rows": T.StructType(
        [
            T.StructField("job_id", T.StringType()),
            T.StructField("epoch_id", T.LongType()),
            T.StructField("partition_id", T.IntegerType()),
            T.StructField("attempt_number", T.IntegerType()),
            T.StructField("task_token", T.StringType()),
            T.StructField("row_text", T.StringType()),
            T.StructField("written_at", T.TimestampType()),
        ]
    ),
    "commit_receipts": T.StructType(
        [
            T.StructField("job_id", T.StringType()),
            T.StructField("epoch_id", T.LongType()),
            T.StructField("mode", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("partition_id", T.IntegerType()),
            T.StructField("attempt_number", T.IntegerType()),
            T.StructField("task_token", T.StringType()),
            T.StructField("row_count", T.LongType()),
            T.StructField("reported_at", T.TimestampType()),
        ]
    ),
    "offset_log": T.StructType(
        [
            T.StructField("job_id", T.StringType()),
            T.StructField("batch_id", T.LongType()),
            T.StructField("log", T.StringType()),
            T.StructField("offset_json", T.StringType()),
            T.StructField("logged_at", T.TimestampType()),
        ]
    ),
    "stream_rows": T.StructType(
        [
            T.StructField("job_id", T.StringType()),
            T.StructField("epoch_id", T.LongType()),
            T.StructField("landed_at", T.TimestampType()),
            T.StructField("string_value", T.StringType()),
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The table's path for a file stream, which takes a folder or a pattern but no single file.

    The pattern matches only the table itself, stored as one file or as a folder of many.
    """
    return f"{data_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; ledger tables use their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def version_folder(base: str, version: int) -> str:
    """The folder of one version of a table that is replaced as a whole."""
    return f"{base}/v={version:020d}"


def latest_version(spark: SparkSession, base: str, before: int | None = None) -> tuple[int, DataFrame | None]:
    """Number and rows of the newest complete version (below ``before``); -1 and None if there is none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(base)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = -1
    for status in fs.listStatus(path) if fs.exists(path) else []:
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            version = int(name[2:])
            if before is None or version < before:
                found = max(found, version)
    return found, spark.read.parquet(version_folder(base, found)) if found >= 0 else None
