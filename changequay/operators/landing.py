"""Land one batch: route each change event to its table and append it as CSV, partitioned by source date."""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from changequay.execution import (
    CASE_SENSITIVE,
    collect_bounded,
    run_concurrently,
    session_settings,
    get_conf_bytes,
)
from changequay.functions.columns import (
    ColumnTypes,
    column,
    evaluate_once,
    let,
    literal,
    build_struct_type,
)
from changequay.functions.csv_fields import is_castable
from changequay.functions.json_values import (
    as_json_text,
    fits_type,
    parse_json_fields,
    top_level_values,
)
from changequay.functions.text import normalize_csv_text, escape_line_breaks
from changequay.model import (
    CAPTURE_KEYS,
    DATE,
    METADATA_KEYS,
    RECORD_SCHEMA,
    SOURCE_MS,
    TABLE,
    TABLE_KEY,
)
from changequay.operators.messages import (
    LANDABLE,
    REJECTION_REASONS,
    TOMBSTONE,
    classify,
    decode_value,
    filter_table,
    message_text,
)
from changequay.operators.schemas import as_landed_rows
from changequay.sources.csv_folders import rebalance_for_write, write_csv
from changequay.sources.file_log import record_columns
from changequay.sources.layout import SOURCE_LEVELS, level_folder, table_folder
from changequay.sources.parquet_folders import append_parquet
from changequay.sources.registry import DeclaredSchema
from changequay.workspace import prepare_join_lookup

RESCUED = "__rescued"
TOO_WIDE = "too_many_columns"
QUARANTINE_FOLDER = "set-aside"
"""Fallback folder under the job id for ``TOO_WIDE`` records when no quarantine path is configured."""
QUARANTINE_SCHEMA = StructType([*RECORD_SCHEMA, StructField("reason", StringType())])

_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_MAX_CACHED_PARTITION_BYTES = 16 << 20
_SOURCE_KEYS = dict(zip(SOURCE_LEVELS, ("__name", "__source_schema")))
# Folder and file creation dominates the cost of small writes, so spread even small batches across all cores.
_SMALL_PARTITIONS_CONF = {_MIN_PARTITION_SIZE_KEY: "16k"}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingOptions:
    """Configuration for landing a batch.

    Attributes:
        tables: Tables to land, matched by exact name. Other messages are rejected.
        declared: Schemas for tables whose columns must stay stable. These tables get an extra
            ``__rescued`` column holding a JSON object of undeclared or type-mismatched values.
            For all other tables, columns are inferred from the messages in the batch.
        time_zone: Time zone used to derive date partitions; ``None`` uses the session time zone.
        lossless: Preserve leading and trailing whitespace in strings; see ``append_csv``.
        by_source: Partition by source database and schema above the table level.
        typed_columns: Per table, the types that readers apply to its undeclared columns. A string
            keeps its JSON quotes only if it is castable to that type, so ``"3"`` is not read as 3.
            All other strings are written as received.
        single_line: Escape line breaks as ``\\n`` and ``\\r`` for line-based readers.
        max_columns: Maximum number of distinct keys per table in one batch. Messages that would
            exceed the limit are quarantined intact, starting with those that have the rarest keys.
    """

    tables: Collection[str]
    declared: Mapping[str, DeclaredSchema] = field(default_factory=dict)
    time_zone: str | None = "UTC"
    lossless: bool = False
    by_source: bool = False
    typed_columns: Mapping[str, ColumnTypes] = field(default_factory=dict)
    single_line: bool = False
    max_columns: int = 10_000

    @property
    def outer_levels(self) -> tuple[str, ...]:
        """Partition levels between the job id and the table."""
        return SOURCE_LEVELS if self.by_source else ()

    @property
    def levels(self) -> tuple[str, ...]:
        """All partition levels under the job id."""
        return (*self.outer_levels, TABLE, DATE)


@dataclass(frozen=True)
class LandingReport:
    """Record counts for a batch, including rejections per reason and rows written per table."""

    n_records: int
    n_tombstones: int
    rejected: Mapping[str, int]
    landed: Mapping[str, int]

    @property
    def is_balanced(self) -> bool:
        """Whether the tombstone, rejected and landed counts add up to the input count."""
        return self.n_records == self.n_tombstones + sum(self.rejected.values()) + sum(
            self.landed.values()
        )


def land_batch(
    records: DataFrame,
    output: str,
    options: LandingOptions,
    quarantine: str | None = None,
) -> LandingReport:
    """Append change events for registered tables to ``output``, partitioned by table and date.

    The source is read once. A single aggregation discovers the columns of all tables, and only tables
    present in the batch are written. Invalid messages never fail the batch: they are counted and, if
    ``quarantine`` is set, written there with their log position and rejection reason.

    CSV is untyped, so each value is serialized according to its own JSON type, with nested values as JSON
    strings. A value of an unexpected type therefore never affects the formatting of other rows in its column.
    """
    spark = records.sparkSession
    cached = _cache_classified(records, options)
    try:
        batch = cached
        while (summary := _count_outcomes_and_keys(batch, options)) is None:
            batch = _reject_rare_keys(batch, options.max_columns)
        outcome_counts, keys_by_table = summary
        landable = batch.filter(F.col("outcome") == LANDABLE)

        def land_table(table: str) -> int:
            return _land_table(
                decode_value(filter_table(landable, table)),
                table,
                keys_by_table[table],
                output,
                options,
            )

        with session_settings(
            spark,
            _SMALL_PARTITIONS_CONF
            | _case_sensitivity_conf(keys_by_table.values(), options),
        ):
            # Writes to the same root share a temporary folder, so run them serially when partitioning by source.
            row_counts = run_concurrently(
                spark, land_table, keys_by_table, at_once=1 if options.by_source else 8
            )
        if quarantine:
            _write_rejected_records(batch, quarantine, (*REJECTION_REASONS, TOO_WIDE))
        elif outcome_counts[TOO_WIDE]:
            logger.warning(
                "%d changes with too many columns go to %s/%s",
                outcome_counts[TOO_WIDE],
                output,
                QUARANTINE_FOLDER,
            )
            _write_rejected_records(batch, f"{output}/{QUARANTINE_FOLDER}", [TOO_WIDE])
    finally:
        cached.unpersist()

    rejected = {
        reason: outcome_counts[reason]
        for reason in (*REJECTION_REASONS, TOO_WIDE)
        if outcome_counts[reason]
    }
    report = LandingReport(
        outcome_counts.total(),
        outcome_counts[TOMBSTONE],
        rejected,
        dict(zip(keys_by_table, row_counts)),
    )
    if not report.is_balanced:
        raise RuntimeError(
            f"the records read and written under {output} do not add up: {report}"
        )
    logger.info("landed under %s: %s", output, report)
    return report


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the original rejected records with their ``reason``. They can be replayed like any other log."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)


def _cache_classified(records: DataFrame, options: LandingOptions) -> DataFrame:
    """Tag records with their table and ``outcome``, and cache them in partitions of bounded compressed size.

    Source partitions grow with the backlog, and each cached partition is read in full for every table.
    """
    spark = records.sparkSession
    classified = _reject_wide_messages(
        classify(records.hint("rebalance"), options.tables), options.max_columns
    )
    partition_bytes = min(
        get_conf_bytes(spark, _ADVISORY_PARTITION_SIZE_KEY), _MAX_CACHED_PARTITION_BYTES
    )
    settings = {
        _ADVISORY_PARTITION_SIZE_KEY: str(partition_bytes),
        _MIN_PARTITION_SIZE_KEY: str(
            min(get_conf_bytes(spark, _MIN_PARTITION_SIZE_KEY), partition_bytes)
        ),
        # Required for AQE to split or coalesce the partitions of a cached plan.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    }
    projected = classified.select(*record_columns(records), TABLE_KEY, "outcome")
    with session_settings(spark, settings):
        # Sort by table so Spark can use column statistics to prune the cached batches of other tables.
        return projected.sortWithinPartitions(TABLE_KEY, "kafka_offset").persist()


def _landable_message_keys() -> Column:
    return F.when(F.col("outcome") == LANDABLE, F.json_object_keys(message_text()))


def _key_counts(batch: DataFrame) -> DataFrame:
    """Count records per ``outcome`` and, for landable changes, per ``table`` and ``key``."""
    table = F.when(F.col("outcome") == LANDABLE, F.col(TABLE_KEY))
    return (
        batch.groupBy(
            "outcome", table.alias("table"), _landable_message_keys().alias("keys")
        )
        .count()
        .select(
            "outcome",
            "table",
            F.explode_outer(F.array_distinct("keys")).alias("key"),
            "count",
        )
        .groupBy("outcome", "table", "key")
        .agg(F.sum("count").alias("n_records"))
    )


def _count_outcomes_and_keys(
    batch: DataFrame, options: LandingOptions
) -> tuple[Counter[str], dict[str, list[str]]] | None:
    """Return record counts per outcome and sorted keys per table, or ``None`` if a table exceeds ``max_columns``."""
    outcome_counts: Counter[str] = Counter()
    keys_by_table = defaultdict(list)
    collect_limit = (
        len(options.tables) * options.max_columns
        + len((TOMBSTONE, TOO_WIDE, *REJECTION_REASONS))
        + 1
    )
    for outcome, table, key, n_records in (
        _key_counts(batch).limit(collect_limit).collect()
    ):
        if key is not None:
            keys_by_table[table].append(key)
        if key in (None, TABLE_KEY):
            outcome_counts[outcome] += n_records
    if any(len(names) > options.max_columns for names in keys_by_table.values()):
        return None
    return outcome_counts, {
        table: sorted(names) for table, names in sorted(keys_by_table.items())
    }


def _reject_wide_messages(batch: DataFrame, max_columns: int) -> DataFrame:
    """Reject messages with more than ``max_columns`` distinct keys.

    A key takes at least five bytes, so keys are only counted for messages long enough to exceed the limit.
    """
    n_keys = F.when(
        F.octet_length("value") > 5 * max_columns,
        F.size(F.array_distinct(_landable_message_keys())),
    )
    return batch.withColumn(
        "outcome", F.when(n_keys > max_columns, TOO_WIDE).otherwise(F.col("outcome"))
    )


def _reject_rare_keys(batch: DataFrame, max_columns: int) -> DataFrame:
    """Reject messages with any key outside their table's ``max_columns`` most frequent keys."""
    rank = F.row_number().over(
        Window.partitionBy("table").orderBy(F.desc("n_records"), "key")
    )
    top_keys = (
        _key_counts(batch)
        .dropna()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= max_columns)
    )
    allowed_keys = top_keys.groupBy(F.col("table").alias(TABLE_KEY)).agg(
        F.collect_list("key").alias("allowed")
    )
    outcome = F.when(
        F.size(F.array_except(_landable_message_keys(), "allowed")) > 0, TOO_WIDE
    ).otherwise(F.col("outcome"))
    return (
        batch.join(prepare_join_lookup(allowed_keys), TABLE_KEY, "left")
        .withColumn("outcome", outcome)
        .drop("allowed")
    )


def _case_sensitivity_conf(
    key_lists: Collection[Sequence[str]], options: LandingOptions
) -> dict[str, str]:
    """Return case-sensitive settings if any keys differ only in case, so Spark treats them as separate columns."""
    name_sets = ({*keys, *METADATA_KEYS, *options.levels} for keys in key_lists)
    has_case_collision = any(
        len(names) > len({name.lower() for name in names}) for names in name_sets
    )
    return CASE_SENSITIVE if has_case_collision else {}


def _land_table(
    messages: DataFrame,
    table: str,
    keys: Sequence[str],
    output: str,
    options: LandingOptions,
) -> int:
    """Parse and append one table's messages, and return the number of rows written."""
    columns = options.declared[table].columns if table in options.declared else keys
    if not any(level in columns for level in options.outer_levels):
        return _write_table(
            _parse_table_rows(messages, table, keys, options), table, output, options
        )

    # Spark cannot write a data column with the same name as a partition column, so build these paths manually.
    source_fields = parse_json_fields(
        F.col("value"),
        build_struct_type(dict.fromkeys(_SOURCE_KEYS.values(), "string")),
    )
    source = F.array(
        *(_default_to_unknown(source_fields[key]) for key in _SOURCE_KEYS.values())
    )
    n_rows = 0
    for (partition_values,) in collect_bounded(
        messages.select(source).distinct(), "sources of one table"
    ):
        folder = "/".join([output, *map(level_folder, SOURCE_LEVELS, partition_values)])
        source_messages = messages.filter(source == F.lit(partition_values))
        n_rows += _land_table(
            source_messages, table, keys, folder, replace(options, by_source=False)
        )
    return n_rows


def _parse_table_rows(
    messages: DataFrame, table: str, keys: Sequence[str], options: LandingOptions
) -> DataFrame:
    """Parse one table's messages into output rows, skipping keys that the output does not need."""
    source_keys = {level: _SOURCE_KEYS[level] for level in options.outer_levels}
    routing_types = {
        TABLE_KEY: "string",
        SOURCE_MS: "long",
        **dict.fromkeys(source_keys.values(), "string"),
    }
    if table in options.declared:
        rows = _parse_with_declared_schema(
            messages, options.declared[table], routing_types
        )
    else:
        if shadowed_keys := [key for key in keys if key in options.levels]:
            logger.warning(
                "table %s: the keys %s are folder levels and do not land",
                table,
                shadowed_keys,
            )
        data_keys = [key for key in keys if key not in (*CAPTURE_KEYS, *options.levels)]
        rows = _parse_with_inferred_schema(
            messages, data_keys, options.typed_columns.get(table, {}), routing_types
        )
    rows = rows.withColumns(
        {level: _default_to_unknown(F.col(key)) for level, key in source_keys.items()}
    )
    rows = as_landed_rows(rows, options.time_zone)
    return _escape_text_columns(rows, options) if options.single_line else rows


def _escape_text_columns(rows: DataFrame, options: LandingOptions) -> DataFrame:
    def escape_column(name: str) -> Column:
        value = column(name) if options.lossless else normalize_csv_text(column(name))
        return escape_line_breaks(value).alias(
            name.replace("\n", "\\n").replace("\r", "\\r")
        )

    is_text = {
        name: dtype == "string" and name not in options.levels
        for name, dtype in rows.dtypes
    }
    return rows.select(
        [
            escape_column(name) if is_text[name] else column(name)
            for name in rows.columns
        ]
    )


def _default_to_unknown(name: Column) -> Column:
    return F.when(name != "", name).otherwise("unknown")


def _parse_with_inferred_schema(
    messages: DataFrame,
    keys: Sequence[str],
    reader_types: ColumnTypes,
    routing_types: ColumnTypes,
) -> DataFrame:
    schema = build_struct_type(
        dict(sorted({**dict.fromkeys(keys, "string"), **routing_types}.items()))
    )
    message, row = F.col("value"), F.col("row")
    values = {name: row[name] for name in schema.names}
    for name in keys:
        if reader_types.get(name, "string") != "string" and name not in routing_types:
            values[name] = as_json_text(
                row[name],
                message,
                name,
                only_if=is_castable(row[name], reader_types[name]),
            )
    parsed = messages.withColumn(
        "row", evaluate_once(parse_json_fields(message, schema))
    )
    return parsed.select([value.alias(name) for name, value in values.items()])


def _parse_with_declared_schema(
    messages: DataFrame, declared: DeclaredSchema, routing_types: ColumnTypes
) -> DataFrame:
    schema = build_struct_type(
        dict(sorted({**declared.columns, **routing_types}.items()))
    )
    declared_types = literal(declared.columns, "map<string, string>")
    unchecked_keys = [
        *METADATA_KEYS,
        *(name for name, dtype in declared.columns.items() if dtype == "string"),
    ]

    def is_schema_mismatch(key: Column, value: Column) -> Column:
        is_compatible = let(
            F.schema_of_variant(value),
            lambda variant_type: fits_type(variant_type, declared_types[key]),
        )
        return ~key.isin(unchecked_keys) & ~is_compatible

    mismatches = F.map_filter(
        top_level_values(messages.sparkSession, F.col("value")), is_schema_mismatch
    )
    rescued = let(
        mismatches, lambda values: F.when(F.size(values) > 0, F.to_json(values))
    )
    return messages.select(
        F.inline(F.array(parse_json_fields(F.col("value"), schema))),
        rescued.alias(RESCUED),
    )


def _write_table(
    rows: DataFrame, table: str, output: str, options: LandingOptions
) -> int:
    """Append one table's rows and return the number of rows written."""
    if options.by_source:
        folder, partition_columns = output, options.levels
    else:
        rows = rows.drop(TABLE)
        folder = f"{output}/{table_folder(table)}"
        partition_columns = (DATE,)
    # Count in the final stage, after the shuffle, so retried tasks are not double-counted.
    observation = Observation()
    observed_rows = rebalance_for_write(rows, partition_columns).observe(
        observation, F.count(F.lit(1)).alias("n_rows")
    )
    write_csv(observed_rows, folder, partition_columns, options.lossless)
    return observation.get["n_rows"]


def _write_rejected_records(
    batch: DataFrame, path: str, reasons: Collection[str]
) -> None:
    rejected = batch.filter(F.col("outcome").isin(*reasons))
    rejected = rejected.select(*record_columns(batch), F.col("outcome").alias("reason"))
    append_parquet(rejected.hint("rebalance"), path)
