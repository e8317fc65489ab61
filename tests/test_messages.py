"""Tests for decoding, tagging and classifying records. Malformed messages are synthetic."""

from datetime import date

import pytest

from changequay.operators.messages import (
    parse_changes,
    classify,
    decode_value,
    drop_tombstones,
    filter_table,
    tag_table,
)
from tests.helpers import bag, make_change, make_df, make_messages_df, records


def test_decoding_keeps_only_the_value_and_replaces_invalid_bytes(spark):
    decoded_df = decode_value(records(spark, "é", b"a\xffb", b"", None))
    assert decoded_df.dtypes == [("value", "string")]
    assert bag(decoded_df) == bag([("é",), ("a\ufffdb",), ("",), (None,)])


def test_only_null_values_are_tombstones(spark):
    df = make_df(
        spark, [(1, "text"), (2, None), (3, ""), (4, "null")], "n int, value string"
    )
    assert bag(drop_tombstones(df)) == bag([(1, "text"), (3, ""), (4, "null")])


@pytest.mark.parametrize("step", [drop_tombstones, tag_table])
@pytest.mark.parametrize("schema", ["n int", "value double", "Value string"])
def test_rejects_missing_or_mistyped_value_column(spark, step, schema):
    with pytest.raises(ValueError, match="'value' of type string"):
        step(make_df(spark, [], schema))


def test_tag_table_extracts_top_level_table_key_from_valid_json_object(spark):
    expected_tags = {
        '{"__table":"parcels","n":1}': "parcels",
        ' {"__t\\u0061ble" : "p\\u00e4rcels"}\n': "pärcels",
        '{"__table":7}': "7",
        '{"__table":null}': None,
        '{"n":1}': None,
        '{"inner":{"__table":"parcels"}}': None,
        '{"__table":"parcels","n:1}': None,
        '{"__table":"parcels"} trailing': None,
        '{"__table":"parcels"},{"__table":"parcels"}': None,
        '[{"__table":"parcels"}]': None,
        "{'__table':'parcels'}": None,
        '{"__table":"parcels","n":NaN}': None,
        "": None,
    }
    assert (
        dict(tag_table(make_messages_df(spark, *expected_tags)).collect())
        == expected_tags
    )


def test_filter_table_requires_exact_match(spark):
    tagged_df = make_df(spark, [("a",), ("A",), ("a ",), (None,)], "__table string")
    assert bag(filter_table(tagged_df, "a")) == bag([("a",)])


def test_classify_assigns_first_matching_outcome(spark):
    cases = [
        (None, "tombstone"),
        ("", "malformed"),
        ("null", "malformed"),
        ("[]", "malformed"),
        ("{}", "untagged"),
        (make_change("other", ms=None), "unregistered"),
        (make_change("parcels", ms=None), "bad_timestamp"),
        (make_change("parcels", ms="1741000000000"), "bad_timestamp"),
        (make_change("parcels", ms=1741000000000.0), "bad_timestamp"),
        (make_change("parcels", ms={"seconds": 1}), "bad_timestamp"),
        (make_change("parcels", ms=10**13), "bad_timestamp"),
        (make_change("parcels", ms=10**30), "bad_timestamp"),
        (make_change("parcels", ms=10**13 - 1), "landable"),
        (make_change("parcels", ms=-1), "landable"),
    ]
    classified_df = classify(
        records(spark, *(value for value, _ in cases)), ["parcels"]
    )
    assert [row.outcome for row in classified_df.orderBy("kafka_offset").collect()] == [
        outcome for _, outcome in cases
    ]


def test_type_mismatch_yields_null_without_affecting_later_fields(spark):
    raw_ids = [1, "2", 3.0, 2**63, True, {"id": 4}, [5, {"n": 6}], None]
    log_df = records(
        spark,
        *(make_change("parcels", {"id": raw_id, "n": 9}, ms=-1) for raw_id in raw_ids)
    )
    parsed_df = parse_changes(log_df, ["parcels"], {"id": "long", "n": "long"}).select(
        "id", "n", "dt"
    )
    assert bag(parsed_df) == {
        (1, 9, date(1969, 12, 31)): 1,
        (None, 9, date(1969, 12, 31)): 7,
    }
