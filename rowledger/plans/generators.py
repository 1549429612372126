"""Generator jobs: resolve load requests by name and produce their numbered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowledger.functions.text import batch_row_text, continuous_row_text, microbatch_row_text
from rowledger.operators import configs as cfg
from rowledger.session import fresh_folder
from rowledger.sources.sequence import expand_numbered_rows
from rowledger.tables import read_table

# Triggers of the micro-batch source the generator job emits per request.
MICROBATCH_TRIGGERS = 3
# Rows per partition the continuous generator job emits per request (horizon).
CONTINUOUS_HORIZON = 10


def resolved_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return cfg.resolve_configs(
        read_table(spark, data_dir, "source_configs"), read_table(spark, data_dir, "format_names")
    )


def read_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every load request resolved by format name into validated options."""
    return cfg.read_by_format(
        read_table(spark, data_dir, "source_configs"), read_table(spark, data_dir, "format_names")
    )


def invalid_config_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Set aside the load requests that no source can serve, with the reason.

    The quarantined requests are written to their own Parquet table (under
    ``out_dir``, or a fresh folder of the session's shared scratch root) and
    read back from it.
    """
    out = out_dir or fresh_folder(spark, "config-quarantine")
    cfg.quarantine(resolved_configs(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def generator_volume_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source role: requests, valid requests and rows produced by one read of all of them."""
    return cfg.volume_by_role(resolved_configs(spark, data_dir))


def batch_rows(resolved: DataFrame) -> DataFrame:
    """Rows of the batch source for every valid batch request."""
    valid = cfg.valid_configs(resolved, "batch_source")
    rows = expand_numbered_rows(
        valid,
        F.col("partitions"),
        F.lit(0),
        F.col("rows_per_partition"),
        ["config_id", "rows_per_partition"],
    )
    return rows.select(
        "config_id",
        "partition",
        "row",
        batch_row_text(F.col("partition"), F.col("row"), F.col("rows_per_partition")).alias(
            "string_value"
        ),
    )


def batch_generator(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered rows of the batch source for every valid batch load request."""
    return batch_rows(resolved_configs(spark, data_dir))


def microbatch_rows(resolved: DataFrame, triggers: int = MICROBATCH_TRIGGERS) -> DataFrame:
    """Rows of the first ``triggers`` triggers of every valid micro-batch request."""
    valid = cfg.valid_configs(resolved, "microbatch_source").select(
        "config_id",
        "partitions",
        "rows_per_partition",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(triggers - 1).cast("bigint"))).alias(
            "batch_id"
        ),
    )
    r = F.col("rows_per_partition").cast("bigint")
    rows = expand_numbered_rows(
        valid,
        F.col("partitions"),
        F.col("batch_id") * r,
        (F.col("batch_id") + 1) * r,
        ["config_id", "batch_id"],
    )
    return rows.select(
        "config_id",
        "batch_id",
        "partition",
        "row",
        microbatch_row_text(
            F.col("partition"), F.col("row"), F.col("range_lo"), F.col("range_hi")
        ).alias("string_value"),
    )


def microbatch_generator(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three triggers of the micro-batch source for every valid request."""
    return microbatch_rows(resolved_configs(spark, data_dir))


def continuous_rows(resolved: DataFrame, horizon: int = CONTINUOUS_HORIZON, after: int = 0) -> DataFrame:
    """Rows ``start+after+1 .. min(start+horizon, end)`` of every partition of every valid request."""
    valid = cfg.valid_configs(resolved, "continuous_source")
    rows = expand_numbered_rows(
        valid,
        F.col("partitions"),
        F.col("start_at") + after,
        F.least(F.col("start_at") + horizon, F.col("end_at")),
        ["config_id", "start_at", "end_at"],
    )
    return rows.select(
        "config_id",
        "partition",
        "row",
        continuous_row_text(
            F.col("partition"), F.col("row"), F.col("start_at"), F.col("end_at")
        ).alias("string_value"),
    )


# Reference SQL (DuckDB dialect) over the tables registered as views.

READ_BY_FORMAT_SQL = r"""
WITH fmt AS (
  SELECT name_key, role, arg_min(options, format_id) AS defaults
  FROM (
    SELECT lower(short_name) AS name_key, role, format_id, options FROM format_names
    WHERE ends_with(role, '_source')
    UNION
    SELECT lower(class_name) AS name_key, role, format_id, options FROM format_names
    WHERE ends_with(role, '_source')
  ) GROUP BY name_key, role
),
j AS (
  SELECT c.config_id, c.format, coalesce(c.options, []) AS opts, f.role, coalesce(f.defaults, []) AS defs
  FROM source_configs c LEFT JOIN fmt f ON lower(trim(c.format)) = f.name_key
),
raw AS (
  SELECT config_id, format, role,
    CASE WHEN len(list_filter(opts, lambda x: lower(x.key) = 'partitions')) > 0
         THEN list_filter(opts, lambda x: lower(x.key) = 'partitions')[-1].value
         ELSE list_filter(defs, lambda x: lower(x.key) = 'partitions')[-1].value END AS v_p,
    CASE WHEN len(list_filter(opts, lambda x: lower(x.key) = 'rowsperpartition')) > 0
         THEN list_filter(opts, lambda x: lower(x.key) = 'rowsperpartition')[-1].value
         ELSE list_filter(defs, lambda x: lower(x.key) = 'rowsperpartition')[-1].value END AS v_r,
    CASE WHEN len(list_filter(opts, lambda x: lower(x.key) = 'start')) > 0
         THEN list_filter(opts, lambda x: lower(x.key) = 'start')[-1].value
         ELSE list_filter(defs, lambda x: lower(x.key) = 'start')[-1].value END AS v_s,
    CASE WHEN len(list_filter(opts, lambda x: lower(x.key) = 'end')) > 0
         THEN list_filter(opts, lambda x: lower(x.key) = 'end')[-1].value
         ELSE list_filter(defs, lambda x: lower(x.key) = 'end')[-1].value END AS v_e
  FROM j
),
ints AS (
  SELECT *,
    CASE WHEN regexp_full_match(v_p, '[+-]?[0-9]+') AND TRY_CAST(v_p AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(v_p AS BIGINT) END AS i_p,
    CASE WHEN regexp_full_match(v_r, '[+-]?[0-9]+') AND TRY_CAST(v_r AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(v_r AS BIGINT) END AS i_r,
    CASE WHEN regexp_full_match(v_s, '[+-]?[0-9]+') AND TRY_CAST(v_s AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(v_s AS BIGINT) END AS i_s,
    CASE WHEN regexp_full_match(v_e, '[+-]?[0-9]+') AND TRY_CAST(v_e AS HUGEINT) BETWEEN -2147483648 AND 2147483647 THEN TRY_CAST(v_e AS BIGINT) END AS i_e,
    role IN ('batch_source', 'microbatch_source') AS uses_rows,
    role = 'continuous_source' AS is_cont
  FROM raw
),
checked AS (
  SELECT *,
    CASE WHEN role IS NULL THEN NULL
         WHEN i_p IS NULL THEN 'partitions'
         WHEN uses_rows AND i_r IS NULL THEN 'rowsperpartition'
         WHEN is_cont AND i_s IS NULL THEN 'start'
         WHEN is_cont AND i_e IS NULL THEN 'end' END AS bad_int,
    CASE WHEN i_p <= 0 THEN 'partitions must be greater than 0'
         WHEN uses_rows AND i_r <= 0 THEN 'rowsperpartition must be greater than 0'
         WHEN is_cont AND i_e <= i_s THEN 'end must be greater than start' END AS out_of_range
  FROM ints
)
SELECT config_id, role,
  CAST(CASE WHEN role IS NOT NULL THEN i_p END AS INTEGER) AS partitions,
  CAST(CASE WHEN uses_rows THEN i_r END AS INTEGER) AS rows_per_partition,
  CAST(CASE WHEN is_cont THEN i_s END AS BIGINT) AS start_at,
  CAST(CASE WHEN is_cont THEN i_e END AS BIGINT) AS end_at,
  (role IS NOT NULL AND bad_int IS NULL AND out_of_range IS NULL) AS valid,
  CASE WHEN role IS NULL THEN 'unknown format: ' || format
       WHEN bad_int IS NOT NULL THEN 'option ' || bad_int || ' is not a 32-bit integer: ' ||
            coalesce(CASE bad_int WHEN 'partitions' THEN v_p WHEN 'rowsperpartition' THEN v_r
                                  WHEN 'start' THEN v_s ELSE v_e END, '<missing>')
       ELSE out_of_range END AS error
FROM checked
"""

_RESOLVED = "WITH rbf AS (" + READ_BY_FORMAT_SQL + ")\n"

INVALID_CONFIG_QUARANTINE_SQL = _RESOLVED + r"""
, ranked AS (
  SELECT config_id,
    max(CAST(valid AS INTEGER)) AS any_valid,
    min(CASE WHEN NOT valid THEN CASE WHEN role IS NULL THEN 0 WHEN error LIKE 'option %' THEN 1 ELSE 2 END END) AS rk
  FROM rbf GROUP BY config_id
)
SELECT c.config_id, c.format, c.options,
  ['unknown_format', 'bad_integer', 'out_of_range'][rk + 1] AS reason
FROM ranked r JOIN source_configs c USING (config_id)
WHERE any_valid = 0
"""

GENERATOR_VOLUME_BY_ROLE_SQL = _RESOLVED + r"""
SELECT role, count(*) AS configs, count(*) FILTER (WHERE valid) AS valid_configs,
  CASE WHEN role = 'continuous_source' THEN NULL
       ELSE sum(CASE WHEN valid THEN CAST(partitions AS BIGINT) * rows_per_partition END) END AS rows_per_read
FROM rbf WHERE role IS NOT NULL GROUP BY role
"""

BATCH_GENERATOR_SQL = _RESOLVED + r"""
SELECT config_id, CAST(p AS INTEGER) AS partition, CAST(r AS BIGINT) AS row,
  'Partition: ' || p || ' || Row ' || r || ' of ' || rows_per_partition AS string_value
FROM rbf, range(1, partitions + 1) a(p), range(1, rows_per_partition + 1) b(r)
WHERE role = 'batch_source' AND valid
"""

MICROBATCH_GENERATOR_SQL = _RESOLVED + r"""
SELECT config_id, CAST(b AS BIGINT) AS batch_id, CAST(p AS INTEGER) AS partition, CAST(n AS BIGINT) AS row,
  'Partition: ' || p || ' || Row ' || n || ' in range of ({"rowNum":' || (b * rows_per_partition)
  || '} through {"rowNum":' || ((b + 1) * rows_per_partition) || '}]' AS string_value
FROM rbf, range(3) t(b), range(1, partitions + 1) a(p),
     range(b * rows_per_partition + 1, (b + 1) * rows_per_partition + 1) c(n)
WHERE role = 'microbatch_source' AND valid
"""

CONTINUOUS_GENERATOR_SQL = _RESOLVED + r"""
SELECT config_id, CAST(p AS INTEGER) AS partition, CAST(n AS BIGINT) AS row,
  'Partition: ' || p || ' || Row ' || n || ' in range of ' || start_at || ' and ' || end_at AS string_value
FROM rbf, range(1, partitions + 1) a(p), range(start_at + 1, least(start_at + 10, end_at) + 1) c(n)
WHERE role = 'continuous_source' AND valid
"""
