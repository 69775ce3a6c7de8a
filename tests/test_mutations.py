"""Fuzz tests that compare JSON parsing and value conversions with Python's own parsers.

All inputs are synthetic and deliberately corrupted.
"""

import calendar
import json
import math
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from lastro.functions import conversions, json_arrays
from lastro.sources import landing

N_CASES = 5000


def generate_mutations(samples: list[str], fragments: list[str]) -> list[str]:
    """Return the samples plus variants with up to three random insertions, replacements or deletions."""
    rng, texts = Random(5), set(samples)
    for _ in range(N_CASES):
        text = rng.choice(samples)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", *fragments])
                + text[pos + rng.randint(0, 2) :]
            )
        texts.add(text)
    return sorted(texts)


def count_json_objects(text: str) -> int | None:
    try:
        # json.loads accepts NaN and Infinity, which are not valid JSON; int rejects both.
        items = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    is_valid = isinstance(items, list) and all(isinstance(item, dict) for item in items)
    return len(items) if is_valid else None


@pytest.mark.parametrize("tagged", [False, True])
@pytest.mark.parametrize(
    "object_type", ["struct<a string, b string>", json_arrays.GENERIC_OBJECT_TYPE]
)
def test_file_is_valid_iff_it_is_a_single_array_of_objects(spark, object_type, tagged):
    samples = [
        "[]",
        "[{}]",
        '[{"a": 1.5, "b": "x"}, {"a": null}]',
        '[{"c": {"d": [1, true]}}]',
    ]
    samples += [
        '[{"c": {"d": 1, "d": 2}}]',
        '[{"a": 1e999}]',
        '[{}],"x":null}',
        '[],"text":[]',
    ]
    fragments = [
        *"[]{},:\"\\ \n\t'0-e.\ufeff",
        "null",
        "NaN",
        "{}",
        "[]",
        ",{}",
        "//",
        "\\u00e7",
    ]
    texts = generate_mutations(samples, fragments)
    files_df = spark.createDataFrame(
        [(text, text) for text in texts], "text string, conteudo string"
    )
    if tagged:
        files_df = files_df.withColumn("conteudo", json_arrays.tag_strings("conteudo"))
    parsed_df = landing.parse_files(files_df, object_type).selectExpr(
        "text", "array_size(records)"
    )
    assert [
        (text, n) for text, n in parsed_df.collect() if n != count_json_objects(text)
    ] == []


def make_regex_converter(pattern: str, convert):
    def convert_or_none(text: str):
        try:
            return (
                convert(text)
                if re.fullmatch(pattern, text, re.ASCII | re.DOTALL)
                else None
            )
        except ValueError:
            return None

    return convert_or_none


def small_int(text: str) -> int | None:
    number = int(re.sub("[^0-9]", "", text))
    return number if number < 2**31 else None


def month_end(text: str) -> date:
    month, year = map(int, text.split("/"))
    return date(year, month, calendar.monthrange(year, month)[1])


def convert_with_spark(spark, conversion, values: list, raw_type: str) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"raw {raw_type}")
    is_invalid = conversion.fault("raw", raw_type)
    value = conversion.convert("raw")
    results = (
        df.selectExpr(is_invalid, f"if({is_invalid}, NULL, {value})")
        .toArrow()
        .to_pydict()
    )
    invalid_flags, converted = results.values()
    assert invalid_flags == [result is None for result in converted]
    return converted


DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIME_PATTERN = r"([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"


@pytest.mark.parametrize(
    ("conversion", "samples", "expected"),
    [
        (
            conversions.DATE,
            ["2024-02-29", "0001-12-31"],
            make_regex_converter(DATE_PATTERN, date.fromisoformat),
        ),
        (
            conversions.TIMESTAMP,
            ["2024-02-29T23:59:59", "2024-03-10T02:00:00.12345"],
            make_regex_converter(
                f"{DATE_PATTERN}T{TIME_PATTERN}", datetime.fromisoformat
            ),
        ),
        (
            conversions.MONTH_END,
            ["02/2028", "12/0001"],
            make_regex_converter(r"\d\d/\d{4}", month_end),
        ),
        (
            conversions.UNSIGNED_INT,
            ["0042", "2147483647", "0" * 20],
            make_regex_converter(r"\d+", small_int),
        ),
        (
            conversions.DIGITS_AS_INT,
            ["1-", "214748364-7"],
            make_regex_converter(".*", small_int),
        ),
    ],
    ids=["day", "instant", "month end", "numeral", "digits"],
)
def test_string_conversion_requires_exact_format(spark, conversion, samples, expected):
    texts = generate_mutations(samples, [*"0123469-+/:. TZ\n٣"])
    results = convert_with_spark(spark, conversion, texts, "string")
    assert [
        (text, actual)
        for text, actual in zip(texts, results)
        if actual != expected(text)
    ] == []


def test_money_rounds_decimal_repr_half_up_and_rejects_overflow(spark):
    def expected(amount: float) -> Decimal | None:
        if not abs(amount) < 1e13:
            return None
        return Decimal(repr(amount)).quantize(Decimal("0.0001"), ROUND_HALF_UP)

    rng = Random(6)
    amounts = [math.nan, math.inf, 1e13, math.nextafter(1e13, 0), -0.0, 5e-324]
    amounts += [rng.randint(-(10**9), 10**9) * 5 / 10**5 for _ in range(N_CASES)]
    amounts += [rng.uniform(-1, 1) * 10 ** rng.randint(-6, 14) for _ in range(N_CASES)]
    results = convert_with_spark(spark, conversions.MONEY, amounts, "double")
    assert [
        (a, actual) for a, actual in zip(amounts, results) if actual != expected(a)
    ] == []
