"""Parsing semi-structured JSON. The malformed documents are synthetic test data."""

import json
import random

import pytest

from tests.helpers import to_multiset, values
from tradelens.functions.json import is_valid, json_query, json_value
from tradelens.operators.documents import explode_json


def texts(spark, documents):
    return spark.createDataFrame(
        [(document,) for document in documents], "text string"
    ).coalesce(1)


def generate_json_value(rng, depth=0):
    def generate_string():
        fragments = [
            '"',
            "\\",
            ":",
            "1.50",
            "é",
            "🧩",
            "\n",
            "\\uD83E",
            "{",
            "]",
            ",",
            " ",
            "true",
            "/",
        ]
        return "".join(rng.choices(fragments, k=rng.randrange(4)))

    type_index = rng.randrange(6 if depth < 3 else 4)
    if type_index == 4:
        return [generate_json_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    if type_index == 5:
        return {
            generate_string(): generate_json_value(rng, depth + 1)
            for _ in range(rng.randrange(4))
        }
    literal = rng.choice([True, False, None])
    return [
        generate_string(),
        rng.randint(-99, 10**20),
        rng.random() * 1e-7,
        literal,
    ][type_index]


def is_valid_in_python(text):
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def test_json_value_returns_scalars_and_json_query_returns_containers(spark):
    documents = ['{"a": "x"}', '{"a": "[1]"}', '{"a": [1]}', '{"a": {}}', '{"a": true}']
    documents += ['{"a": null}', '{"A": 1}', None]
    rows = (
        texts(spark, documents)
        .select(json_value("text", "$.a"), json_query("text", "$.a"))
        .collect()
    )
    assert (
        rows
        == [("x", None), ("[1]", None), (None, "[1]"), (None, "{}"), ("true", None)]
        + [(None, None)] * 3
    )


def test_preserves_number_formatting(spark):
    numbers = ["1.50", "-0", "1E+2", "0.000000000", "9999999999999999.99", "1e999"]
    df = texts(spark, [f'{{"a": {number}, "b": [ {number} ]}}' for number in numbers])
    assert values(df.select(json_value("text", "$.a"))) == numbers
    assert values(df.select(json_query("text", "$.b"))) == [
        f"[{number}]" for number in numbers
    ]


def test_paths_support_mixed_type_arrays_and_quoted_keys(spark):
    df = texts(spark, ['{"a": ["text", {"b c": [7, 8]}], "a": "repeated"}'])
    paths = ['$.a[1]."b c"[1]', "$.a[0]", "$.a[0][0]", "$.a[2]", "$.a.b"]
    assert df.select(*[json_value("text", path) for path in paths]).first() == (
        "8",
        "text",
        None,
        None,
        None,
    )


def test_malformed_path_raises_value_error(spark):
    with pytest.raises(ValueError, match="not a JSON path"):
        json_value("text", "a.b")


def test_malformed_json_is_invalid_and_yields_null(spark):
    documents = [
        "",
        " ",
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},{"":0}]',
        '{"a": 1},0]',
        "{'a': 1}",
        '{"a": 1,}',
    ]
    documents += [
        '{"a": 01}',
        '{"a": 1.}',
        '{"a": NaN}',
        '{"a": 1, 2: 3}',
        '{"a": "x',
        '"cut',
        '{"a": "\t"}',
    ]
    rows = (
        texts(spark, documents)
        .select(is_valid("text"), json_value("text", "$.a"))
        .collect()
    )
    assert rows == [(False, None)] * len(documents)


def test_random_documents_round_trip_as_compact_json(spark):
    rng = random.Random(2)
    documents = [[generate_json_value(rng)] for _ in range(500)]
    df = texts(
        spark,
        [json.dumps(document, indent=rng.choice([None, 1])) for document in documents],
    )
    expected = [
        json.dumps(document, separators=(",", ":"), ensure_ascii=False)
        for document in documents
    ]
    assert values(df.select(json_query("text", "$"))) == expected


def test_is_valid_matches_python_parser_on_fuzzed_documents(spark):
    rng = random.Random(3)
    fuzzed_documents = []
    for _ in range(3000):
        text = json.dumps({"a": generate_json_value(rng)}, ensure_ascii=False)
        offset = rng.randrange(len(text))
        replacement = rng.choice(['"', "\\", "1", ",", ":", "]", ""])
        fuzzed_documents.append(
            text[:offset] + replacement + text[offset + rng.randrange(3) :]
        )
    assert values(texts(spark, fuzzed_documents).select(is_valid("text"))) == [
        is_valid_in_python(text) for text in fuzzed_documents
    ]


def test_parses_long_escaped_string_without_truncation(spark):
    long_text = 'say "\\hi"\n' * 100_000
    document = json.dumps({"a": long_text})
    assert values(
        texts(spark, [document, document[:-2]]).select(json_value("text", "$.a"))
    ) == [long_text, None]


def test_explode_json_returns_each_member_with_its_type(spark):
    document = '{"n": null, "s": "7", "i": 7.0, "b": false, "a": [1, "x"], "o": {"z": 1, "y": 2}}'
    assert to_multiset(
        explode_json(
            texts(spark, [document, '["first"]', '"scalar"', "{", None]), "text"
        )
    ) == to_multiset(
        [
            ("n", None, 0),
            ("s", "7", 1),
            ("i", "7.0", 2),
            ("b", "false", 3),
            ("a", '[1,"x"]', 4),
            ("o", '{"z":1,"y":2}', 5),
            ("0", "first", 1),
        ]
    )
