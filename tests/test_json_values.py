"""Fuzz tests that compare strict JSON parsing with Python's parser on synthetic, randomly corrupted messages."""

import json
import random

import pytest

from changequay.operators.messages import with_json_fields
from changequay.operators.schemas import explode_values
from tests.helpers import bag, make_df

JSON_LITERALS = [
    *("1", "-0", "7.0", "-2.50", "1e3", "1E-2", "true", "false", "null"),
    *(str(2**63 - 1), str(-(2**63)), str(2**63), f"{10**23}.0", str(10**40)),
    *('""', '"12"', '"NaN"', r'"a\"}\\"', r'"é\n"', '"😀"'),
    *("[]", "{}", '[1,{"id":2}]', '{"id":[3],"x":"]"}'),
]
TYPE_NAMES = {
    int: "integer",
    float: "fraction",
    str: "string",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


def parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng, messages = random.Random(13), []
    for _ in range(8_000):
        keys = rng.sample(["id", "flag", "weight", "note", "a.b"], rng.randrange(5))
        text = (
            "{"
            + ", ".join(f'"{key}":{rng.choice(JSON_LITERALS)}' for key in keys)
            + "}"
        )
        pos = rng.randrange(len(text) + 1)
        char = rng.choice("{}[],:\"\\' \n0.e-x")
        messages.append(
            rng.choice(
                [
                    text,
                    text[:pos],
                    text[:pos] + text[pos + 1 :],
                    text[:pos] + char + text[pos:],
                ]
            )
        )
    fragments = [
        *"[]{},",
        '],"x":[',
        '],"closed":true}',
        "]}",
        ",{}",
        ',{"id":2}]}',
        "1",
        " junk",
        ',"a":',
        '"',
    ]
    messages += [
        '{"id":1}' + "".join(rng.choices(fragments, k=rng.randint(1, 4)))
        for _ in range(2_000)
    ]
    return [
        *messages,
        '{"note":1,"id":2,"note":"last"}',
        '{"note":[{"a":1,"a":2}],"id":3}',
        '{"__parse_error":1,"id":4}',
    ]


def test_parses_only_well_formed_objects_and_correctly_typed_fields(spark, texts):
    def get_expected_fields(message: dict | None) -> tuple:
        row_id, flag, weight = map((message or {}).get, ("id", "flag", "weight"))
        return (
            message is not None,
            row_id if type(row_id) is int and -(2**63) <= row_id < 2**63 else None,
            flag if type(flag) is bool else None,
            float(str(weight)) if type(weight) in (int, float) else None,
        )

    field_types = {"id": "long", "flag": "boolean", "weight": "double"}
    actual_df = with_json_fields(
        make_df(spark, [(text,) for text in texts], "value string"),
        field_types,
        is_object="is_object",
    )
    expected = [(text, *get_expected_fields(parse_json_object(text))) for text in texts]
    assert bag(actual_df.select("value", "is_object", *field_types)) == bag(expected)


def test_inferred_json_types_match_python_parser(spark, texts):
    objects = {text: message for text in texts if (message := parse_json_object(text))}
    values_df = explode_values(
        make_df(spark, [(text, text) for text in objects], "text string, value string"),
        "text",
    )
    expected = [
        (text, key, TYPE_NAMES[type(value)])
        for text in objects
        for key, value in objects[text].items()
    ]
    assert bag(values_df.select("text", "column_name", "json_type")) == bag(expected)


def test_duplicate_keys_keep_last_value_at_every_nesting_level(spark):
    values_df = explode_values(
        make_df(spark, [('{"a":1,"b":[{"c":1,"c":2}],"a":"x"}',)], "value string")
    )
    assert bag(values_df.selectExpr("column_name", "to_json(json_value)")) == bag(
        [("a", '"x"'), ("b", '[{"c":2}]')]
    )
