"""Differential fuzz test of the strict JSON reader against Python's ``json`` module."""

import json
import random

from pyspark.sql import functions as F

from ridemeter.functions import strict_json
from tests.support import make_df

FIELDS = ("name", "size", "extra")

# Synthetic seed inputs that corrupt() mutates to generate fuzz cases.
FUZZ_SEEDS = [
    '{"name": "a b", "size": 1.50}',
    '{"name":"","size":-0}',
    '{"name": "|a|", "size": 3, "extra": {"a": "b"}}',
    '{"size": 2e3, "name": "q\\"\\\\ \\u00e9 | 車", "extra": null}',
    '{"name": "x", "name": 7, "size": [1, {"k": 1, "k": 2}], "other": true}',
    ' {"extra": {"a": "}"}, "size": "5", "name": false}\n',
    "{}",
]
ADVERSARIAL_INPUTS = [
    None,
    "",
    "null",
    "5",
    '"}"',
    '[{"name": "a"}]',
    "{'name': 'a'}",
    '{"size": NaN}',
    '{"size": Infinity}',
    '{"size": 01}',
    '{"size": 1.}',
    '{"size": +1}',
    '{"size": 1,}',
    "{5: 1}",
    '{"extra": {5 : 1}}',
    '{"name": "a"} trailing',
    '{"name": "a"}{"name": "b"}',
    '{"name": "a"},{"end":true}',
    '{"name": "a"},{"end":true}] trailing',
    '{"name": "line\nbreak", "size": 1}',
    '{"name": "a", "size": 1}\x00',
    '{"name": "' + '\\"' * 30_000,
    '{"name": "' + "long \\n" * 30_000 + '", "size": 1}',
]


class NumberLiteral(str):
    """The original text of a JSON number."""


def parse_json_reference(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            text or "",
            parse_int=NumberLiteral,
            parse_float=NumberLiteral,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    summary = {"has_other_keys": bool(parsed.keys() - set(FIELDS))}
    if isinstance(parsed.get("extra"), dict):
        parsed |= {f"extra.{name}": value for name, value in parsed["extra"].items()}
    for name in (*FIELDS, "extra.a"):
        value = parsed.get(name)
        summary[name] = {
            "present": name in parsed,
            "null": value is None,
            "string": value if type(value) is str else None,
            "number": str(value) if type(value) is NumberLiteral else None,
        }
    return summary


def corrupt(text, rng):
    for _ in range(rng.randint(1, 2)):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", *'"\\{}[],: 0.e-|\t'])
            + text[index + rng.choice([0, 1, 1, 6]) :]
        )
    return text


def test_reader_matches_python_json_on_fuzzed_input(spark):
    rng = random.Random(7)
    texts = (
        FUZZ_SEEDS
        + ADVERSARIAL_INPUTS
        + [corrupt(rng.choice(FUZZ_SEEDS), rng) for _ in range(6_000)]
    )
    input_df = make_df(spark, "text string", [(text,) for text in texts])
    reader = strict_json.JsonReader(
        "tokens", {"name": str, "size": float}, {"extra": {"a": str}}
    )

    def summarize_token(token):
        return F.struct(
            (~strict_json.is_absent(token)).alias("present"),
            strict_json.is_null(token).alias("null"),
            strict_json.string_value(token).alias("string"),
            F.when(strict_json.is_number(token), token).alias("number"),
        )

    summary_col = F.struct(
        reader.has_other_keys().alias("has_other_keys"),
        *[
            summarize_token(reader.token(path)).alias(path)
            for path in (*FIELDS, "extra.a")
        ],
    )
    parsed_df = reader.read(input_df, "text").select(
        "text", F.when(reader.is_object(), summary_col).alias("read")
    )
    results = [row.asDict(recursive=True) for row in parsed_df.collect()]
    assert len(results) == len(texts)
    assert sum(row["read"] is not None for row in results) > 500
    assert [
        row["text"]
        for row in results
        if row["read"] != parse_json_reference(row["text"])
    ] == []
