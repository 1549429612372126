"""Resolving generator load requests by format name, as a load by name would.

A load request names a format (a short name or a class name, in any case, maybe
padded with white space) and a list of options. Resolution finds the source
roles the name stands for, merges the options over the role's defaults and
validates them before any row is read:

* option keys compare case-insensitively; of repeated keys the last wins;
  unknown keys are ignored; a null option list counts as empty;
* a value is an integer only in strict form (see :func:`strict_int`);
* a batch or micro-batch role needs ``partitions > 0`` and
  ``rowsperpartition > 0``; a continuous role needs ``partitions > 0`` and
  ``end > start`` (a negative start is fine).

The registered formats are a small fixed list, so that side of the join is
broadcast; the request side is never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowledger.functions.integers import strict_int
from rowledger.tables import OPTION_LIST

# Quarantine reasons, in order of precedence.
REASONS = ("unknown_format", "bad_integer", "out_of_range")


def _source_formats(format_names: DataFrame) -> DataFrame:
    """One row per (lower-case name, source role) with the role's option defaults."""
    sources = format_names.where(F.col("role").endswith("_source"))
    names = sources.select(
        F.explode(F.array_distinct(F.array(F.lower("short_name"), F.lower("class_name")))).alias(
            "name_key"
        ),
        "role",
        "format_id",
        F.col("options").alias("defaults"),
    )
    # Several registered rows may give the same name the same role; keep the
    # defaults of the lowest format id so the result is deterministic.
    return names.groupBy("name_key", "role").agg(
        F.min_by(F.struct("format_id", "defaults"), "format_id").alias("fmt")
    ).select("name_key", "role", F.col("fmt.defaults").alias("defaults"))


# Option keys the source roles read (lower case): batch and micro-batch read
# partitions and rowsperpartition, continuous reads partitions, start and end.
OPTION_KEYS = ("partitions", "rowsperpartition", "start", "end")


def _last_values(options: Column) -> Column:
    """One pass over an option list: per known key, whether it was given and its last value."""
    empty = F.struct(*[F.lit(False).alias(f"has_{k}") for k in OPTION_KEYS],
                     *[F.lit(None).cast("string").alias(k) for k in OPTION_KEYS])

    def step(acc: Column, o: Column) -> Column:
        key = F.lower(o["key"])

        def is_key(k: str) -> Column:
            return F.coalesce(key == k, F.lit(False))

        return F.struct(
            *[(acc[f"has_{k}"] | is_key(k)).alias(f"has_{k}") for k in OPTION_KEYS],
            *[F.when(is_key(k), o["value"]).otherwise(acc[k]).alias(k) for k in OPTION_KEYS],
        )

    return F.aggregate(F.coalesce(options, F.array().cast(OPTION_LIST)), empty, step)


def resolve_configs(source_configs: DataFrame, format_names: DataFrame) -> DataFrame:
    """One row per config and per source role its format resolves to.

    Columns: ``config_id, role, partitions INT, rows_per_partition INT,
    start_at BIGINT, end_at BIGINT, valid, error, reason`` plus ``format`` and
    ``options`` as given. A config whose format resolves to no source role gives
    one row with a null role.
    """
    formats = F.broadcast(_source_formats(format_names))
    configs = source_configs.select(
        "config_id", "format", "options", F.lower(F.trim("format")).alias("name_key")
    )
    joined = configs.join(formats, "name_key", "left")

    uses_rows = F.col("role").isin("batch_source", "microbatch_source")
    is_cont = F.col("role") == "continuous_source"
    # Given values and defaults are folded once each; the steps below are
    # separate projections so no lookup is repeated inside the checks.
    folded = joined.select(
        "config_id", "format", "options", "role",
        _last_values(F.col("options")).alias("_given"),
        _last_values(F.col("defaults")).alias("_default"),
    )
    raw = folded.select(
        "config_id", "format", "options", "role",
        *[
            F.when(F.col(f"_given.has_{k}"), F.col(f"_given.{k}")).otherwise(F.col(f"_default.{k}")).alias(f"raw_{k}")
            for k in OPTION_KEYS
        ],
    )
    parsed = raw.select("*", *[strict_int(F.col(f"raw_{k}")).alias(f"int_{k}") for k in OPTION_KEYS])

    p, r, s, e = (F.col(f"int_{k}") for k in ("partitions", "rowsperpartition", "start", "end"))
    bad_int = (
        F.when(F.col("role").isNull(), F.lit(None).cast("string"))
        .when(p.isNull(), F.lit("partitions"))
        .when(uses_rows & r.isNull(), F.lit("rowsperpartition"))
        .when(is_cont & s.isNull(), F.lit("start"))
        .when(is_cont & e.isNull(), F.lit("end"))
    )
    out_of_range = (
        F.when(p <= 0, F.lit("partitions must be greater than 0"))
        .when(uses_rows & (r <= 0), F.lit("rowsperpartition must be greater than 0"))
        .when(is_cont & (e <= s), F.lit("end must be greater than start"))
    )
    reason = (
        F.when(F.col("role").isNull(), F.lit("unknown_format"))
        .when(bad_int.isNotNull(), F.lit("bad_integer"))
        .when(out_of_range.isNotNull(), F.lit("out_of_range"))
    )
    error = (
        F.when(F.col("role").isNull(), F.concat(F.lit("unknown format: "), F.col("format")))
        .when(
            bad_int.isNotNull(),
            F.concat(
                F.lit("option "),
                bad_int,
                F.lit(" is not a 32-bit integer: "),
                F.coalesce(
                    F.when(bad_int == "partitions", F.col("raw_partitions"))
                    .when(bad_int == "rowsperpartition", F.col("raw_rowsperpartition"))
                    .when(bad_int == "start", F.col("raw_start"))
                    .otherwise(F.col("raw_end")),
                    F.lit("<missing>"),
                ),
            ),
        )
        .when(out_of_range.isNotNull(), out_of_range)
    )
    return parsed.select(
        "config_id",
        "role",
        F.when(F.col("role").isNotNull(), p).cast("int").alias("partitions"),
        F.when(uses_rows, r).cast("int").alias("rows_per_partition"),
        F.when(is_cont, s).cast("bigint").alias("start_at"),
        F.when(is_cont, e).cast("bigint").alias("end_at"),
        reason.isNull().alias("valid"),
        error.alias("error"),
        reason.alias("reason"),
        "format",
        "options",
    )


def read_by_format(source_configs: DataFrame, format_names: DataFrame) -> DataFrame:
    """The resolved options of every load request, in the published column order."""
    return resolve_configs(source_configs, format_names).select(
        "config_id",
        "role",
        "partitions",
        "rows_per_partition",
        "start_at",
        "end_at",
        "valid",
        "error",
    )


def valid_configs(resolved: DataFrame, role: str) -> DataFrame:
    """Valid resolutions for one source role."""
    return resolved.where((F.col("role") == role) & F.col("valid"))


def quarantine(resolved: DataFrame) -> DataFrame:
    """Configs valid for no role, with the earliest applicable reason.

    Columns: ``config_id, format, options, reason``.
    """
    rank = F.when(F.col("reason") == REASONS[0], 0).when(F.col("reason") == REASONS[1], 1).otherwise(2)
    per_config = resolved.groupBy("config_id").agg(
        F.max(F.col("valid").cast("int")).alias("any_valid"),
        F.min(F.when(~F.col("valid"), rank)).alias("reason_rank"),
        F.first("format").alias("format"),
        F.first("options").alias("options"),
    )
    reason = F.try_element_at(F.array(*[F.lit(r) for r in REASONS]), F.col("reason_rank") + 1)
    return per_config.where(F.col("any_valid") == 0).select(
        "config_id", "format", "options", reason.alias("reason")
    )


def volume_by_role(resolved: DataFrame) -> DataFrame:
    """Per source role: configs, valid configs, and rows one read of all valid ones yields."""
    rows = F.col("partitions").cast("bigint") * F.col("rows_per_partition").cast("bigint")
    return (
        resolved.where(F.col("role").isNotNull())
        .groupBy("role")
        .agg(
            F.count(F.lit(1)).alias("configs"),
            F.count(F.when(F.col("valid"), 1)).alias("valid_configs"),
            F.sum(F.when(F.col("valid"), rows)).alias("rows_per_read"),
        )
        .select(
            "role",
            "configs",
            "valid_configs",
            F.when(F.col("role") == "continuous_source", F.lit(None).cast("bigint"))
            .otherwise(F.col("rows_per_read"))
            .alias("rows_per_read"),
        )
    )
