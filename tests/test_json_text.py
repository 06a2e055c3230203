"""Tests that strict JSON parsing matches Python's parser, including on deliberately malformed input."""

import json
import random

from pyspark.sql import functions as F

from shirepulse.frames import create_literal_df
from shirepulse.functions.json_text import (
    parse_array_elements,
    parse_array_objects,
    count_objects,
    parse_marked_objects,
    marked_text,
)
from shirepulse.operators.pages import profile_json_keys
from shirepulse.operators.snapshots import parse_manifest_body
from tests.rows import archive, page


def generate_mutations(seeds: list[str], count: int) -> list[str]:
    rng, texts = random.Random(3), list(seeds)
    for _ in range(count):
        text = rng.choice(seeds)
        pos = rng.randrange(len(text) + 1)
        token = rng.choice([*"[]{},:\"'\\ \n0-.ex", "null", "NaN", ""])
        texts.append(
            rng.choice(
                [
                    text[:pos],
                    text[:pos] + token + text[pos:],
                    text[:pos] + token + text[pos + 1 :],
                ]
            )
        )
    return texts


def parse(text: str) -> object:
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


def test_page_parsing_matches_python(spark):
    seeds = [
        '[{"a": "x", "b": [1, {"c": null}]}, {}, {"a": "q\\"{é"}]',
        '[{"a": "y"}, 7, "{\\"a\\": 1}", null, [], true]',
        ' [ {"b": -1.5e3, "a": "1", "a": "2"} ]\n',
    ]
    text_col = F.col("text")
    pages_df = create_literal_df(
        spark, zip(generate_mutations(seeds, 4000)), "text string"
    )
    for body, count, elements, objects in pages_df.select(
        text_col,
        count_objects(text_col),
        parse_array_elements(text_col),
        parse_array_objects(text_col, ["a"]),
    ).collect():
        items = parse(body)
        if not isinstance(items, list):
            assert (count, elements, objects) == (None, None, None), body
            continue
        records = [item for item in items if isinstance(item, dict)]
        assert count == (len(items) if records == items else None), body
        assert [element.is_object for element in elements] == [
            isinstance(item, dict) for item in items
        ], body
        assert [obj.a for obj in objects] == [item.get("a") for item in records], body


def test_trailing_content_cannot_escape_json_wrapper(spark):
    suffixes = [
        ", null]} junk",
        ', null], "x": [0',
        "}} junk",
        ', "x": []',
        '}, "sealed": {"x": []',
        " []",
    ]
    pages_df = create_literal_df(
        spark, [('[{"year":"2023"}]' + suffix,) for suffix in suffixes], "text string"
    )
    assert pages_df.filter(count_objects(F.col("text")).isNotNull()).collect() == []


def test_marked_values_preserve_source_text(spark):
    seeds = [
        r'[{"a": 12.50, "b": "x: 1.5 \" \u0022 \\u0022 #", "c": {"d": -0.10, "e": ["#1", 2]}, "f": "[1.50,  2]"}]'
    ]
    values_col = F.transform(
        parse_marked_objects(F.col("text")),
        lambda obj: F.transform(F.map_values(obj), marked_text),
    )
    pages_df = create_literal_df(
        spark, zip(generate_mutations(seeds, 3000)), "text string"
    )
    for body, actual in pages_df.select("text", values_col).collect():
        assert (actual is None) == (parse(body) is None), body
        if actual:
            (expected,) = json.loads(body, parse_float=str, parse_int=str)
            for text, (key, value) in zip(actual[0], expected.items(), strict=True):
                assert text == value or json.loads(text) == parse(body)[0][key], body


def test_manifest_parsing_matches_python(spark):
    seeds = [
        '{"id": "x", "total_records": 120, "pages": ["a", "b"]}',
        '{\n"pages": [],\n"total_records": 0, "z": [1]}',
    ]
    manifests_df = create_literal_df(
        spark, zip(generate_mutations(seeds, 4000)), "text string"
    )
    for body, actual in manifests_df.select(
        "text", parse_manifest_body(F.col("text"))
    ).collect():
        fields = parse(body)
        total, pages = (
            map(fields.get, ["total_records", "pages"])
            if isinstance(fields, dict)
            else (None, None)
        )
        well_formed = (
            type(total) is int
            and type(pages) is list
            and all(type(name) is str for name in pages)
        )
        assert actual == ((total, pages) if well_formed else None), body


def test_non_string_values_are_read_as_raw_json(spark):
    values = [
        "12",
        "-0.5",
        "27.0",
        "12.50",
        "12345678.5",
        "1e3",
        "123456789012345678901234567890",
        "true",
        '{"b":[1]}',
    ]
    body = "[" + ", ".join(f'{{"a": {value}}}' for value in values) + "]"
    actual_df = create_literal_df(spark, [(body,)], "text string").select(
        F.inline(parse_array_objects(F.col("text"), ["a"]))
    )
    assert [row.a for row in actual_df.collect()] == values


def test_duplicate_key_is_counted_once_using_last_value(spark):
    pages_df = archive(
        spark,
        page(
            "x",
            1,
            0,
            '[{"a": 1, "b": 2, "a": "[", "b": null}, {"a": {"c": 1, "c": 2}}]',
        ),
    ).pages()
    assert profile_json_keys(pages_df).drop("dataset_id", "stamp").collect() == [
        ("a", 2, ["object", "string"])
    ]
