"""Schema, constants and terminology for a change data capture (CDC) feed.

A *record* is one entry in a topic. Its *position* is its topic, partition and offset. A record with
a null value is a *tombstone*; any other value is a *message*. A *change* is a message consisting of one
flat JSON object with a table name and a plausible source timestamp. It contains the source row's
columns (the *payload*) alongside the metadata keys below.
"""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

RECORD_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("kafka_ts", TimestampType()),
        StructField("kafka_ts_type", IntegerType()),
        StructField("kafka_key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)
POSITION_COLUMNS = ("topic", "kafka_partition", "kafka_offset")

# Metadata keys that the CDC connector adds to every row. Landing keeps the first three.
TABLE_KEY = "__table"
SOURCE_MS = "__source_ts_ms"
OP = "__op"
CAPTURE_KEYS = ("__name", "__lsn", "__txId", "__source_schema", "__ts_ms", "__deleted")
METADATA_KEYS = (TABLE_KEY, SOURCE_MS, OP, *CAPTURE_KEYS)
LSN = "__lsn"
TX_ID = "__txId"

# Partition columns of a landed table.
TABLE = "tableName"
DATE = "dt"

CORRUPT_RECORD = "_corrupt_record"

MAX_EPOCH_MS = 10**13 - 1
"""Maximum valid epoch milliseconds. Larger values are assumed to be micro- or nanoseconds sent by mistake."""
