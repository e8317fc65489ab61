"""Jobs that convert data between tables, change events, logs and CSV folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changequay.execution import union_all
from changequay.functions.columns import select_case_sensitive
from changequay.functions.grouping import sum_columns
from changequay.functions.times import day_start_ms
from changequay.model import CORRUPT_RECORD, DATE, OP, SOURCE_MS, TABLE, TABLE_KEY
from changequay.operators.encoding import build_change_event, encode_changes
from changequay.operators.messages import (
    decode_value,
    drop_tombstones,
    message_text,
    total_value_bytes,
    with_json_fields,
)
from changequay.operators.schemas import json_to_columns, parse_table_changes
from changequay.plans.inputs import FIRST_DAY, Inputs
from changequay.sources.csv_folders import append_csv, read_csv
from changequay.sources.file_log import append_records, read_log
from changequay.workspace import new_folder


def publish_table_as_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the shipment extract to a file log as create events, then read back and parse the messages."""
    log_path = new_folder(spark, "log")
    shipments = Inputs(spark, data_dir).export("shipments")
    append_records(
        encode_changes(
            shipments, "cdc_bootstrap", "shipments", day_start_ms(FIRST_DAY)
        ),
        log_path,
    )
    fields = {
        TABLE_KEY: "string",
        OP: "string",
        SOURCE_MS: "long",
        "id": "long",
        "account_id": "long",
        "status": "string",
        "weight": "double",
        "depot": "string",
        "postcode": "long",
        "booked_at": "string",
        "note": "string",
    }
    return with_json_fields(read_log(spark, log_path), fields).select(
        "topic", _n_keys(), *fields
    )


def encode_nested_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode devices as change events, preserving objects, arrays and nulls, and return each with its parsed values."""
    devices = Inputs(spark, data_dir).export("devices")
    events = devices.select(
        "id",
        build_change_event(devices.columns, "devices", day_start_ms(FIRST_DAY)).alias(
            "value"
        ),
    )
    return events.withColumn("row", F.from_json("value", devices.schema)).select(
        "id",
        "value",
        _n_keys(),
        "row.depot",
        "row.battery",
        F.col("row.spot").isNotNull().alias("has_spot"),
        F.col("row.spot.x").alias("spot_x"),
        F.col("row.spot.y").alias("spot_y"),
        F.array_size("row.tags").alias("n_tags"),
    )


def _n_keys() -> Column:
    return F.size(F.json_object_keys(message_text())).alias("n_keys")


def republish_records(
    spark: SparkSession, data_dir: str, suffix: str = "_replay"
) -> DataFrame:
    """Copy all records byte for byte to renamed topics in a new log, and return record and byte counts per topic."""
    log_path = new_folder(spark, "log")
    append_records(
        Inputs(spark, data_dir)
        .log()
        .withColumn("topic", F.concat("topic", F.lit(suffix))),
        log_path,
    )
    # Group by a hash of each value so the distinct count does not shuffle full payloads.
    return (
        read_log(spark, log_path)
        .groupBy("topic", F.unhex(F.sha2("value", 256)).alias("digest"))
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(F.col("value").isNull()).alias("n_tombstones"),
            F.count_if(F.octet_length("value") == 0).alias("n_empty"),
            total_value_bytes().alias("n_bytes"),
        )
        .groupBy("topic")
        .agg(
            *sum_columns("n_records", "n_tombstones", "n_empty"),
            F.count("digest").alias("n_distinct"),
            *sum_columns("n_bytes"),
        )
    )


def capture_malformed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse messages into columns, keeping the raw text of any that are not JSON objects in ``_corrupt_record``."""
    messages = drop_tombstones(decode_value(Inputs(spark, data_dir).records()))
    return json_to_columns(
        messages,
        {TABLE_KEY: "string", OP: "string", "id": "long", CORRUPT_RECORD: "string"},
    )


def extract_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-read account changes directly from the log as typed, dated rows without capture metadata."""
    payload_columns = {
        "active": "boolean",
        "balance": "double",
        "email": "string",
        "fax": "string",
        "id": "long",
        "locale": "string",
        "name": "string",
        "parent_id": "long",
        "tier": "string",
    }
    rows = parse_table_changes(
        Inputs(spark, data_dir).records(),
        "accounts",
        hints={OP: "string", **payload_columns},
    )
    return select_case_sensitive(rows, [OP, SOURCE_MS, TABLE, *payload_columns, DATE])


def append_table_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export accounts as unpartitioned and tier-partitioned CSV, in two appends each, and read both layouts back."""
    accounts = Inputs(spark, data_dir).export("accounts")
    base = new_folder(spark, "export")
    is_active = F.col("active").eqNullSafe(True)
    layout_dfs = []
    for layout, partition_by in {"plain": [], "by_tier": ["tier"]}.items():
        for rows in (accounts.filter(is_active), accounts.filter(~is_active)):
            append_csv(rows, f"{base}/{layout}", partition_by)
        layout_dfs.append(
            read_csv(spark, f"{base}/{layout}", accounts.schema).withColumn(
                "layout", F.lit(layout)
            )
        )
    return union_all(layout_dfs).select(
        "layout", "id", "name", "tier", "balance", "active"
    )
