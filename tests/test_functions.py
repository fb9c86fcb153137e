"""Test scalar functions against Python reference implementations. Malformed inputs are synthetic."""

import json
import random
from datetime import UTC, datetime
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import DecimalType

from rowfold.functions import json as json_sql
from rowfold.functions import money, text, times
from rowfold.functions.sql import named, quoted
from rowfold.functions.unbounded import fold_json
from tests.by_hand import INVALID_JSON, amount, decode, format_amount
from tests.results import collect_rows
from tests.rows import make_df

MONEY_STRINGS = [
    *(
        "12.5",
        "12.500",
        "1250E-2",
        " +012.50 ",
        ".125e2",
        "12.5000000000000000000003",
        "-12.5",
    ),
    *("0", "-0.0", "0e999", ".0", "5.", "100", "1e2", "0.001", "1e-45", "1" + "0" * 50),
    *(
        "9999999999.99",
        "10000000000",
        "9999999999.990000000000000",
        "0" * 45 + "1",
        "1e+0000001",
    ),
    *(
        "",
        " ",
        ".",
        "+",
        "e5",
        "1e",
        "1.2.3",
        "12,40",
        "NaN",
        "-Infinity",
        "1_0",
        "0x10",
        "1d",
    ),
    *("\t1", "1\n", "1 0", "--1", "١٢", None),
]


def evaluate(spark, schema, rows, expression):
    """Evaluate the expression on each row and return the results in input order."""
    return [
        row["v"]
        for row in collect_rows(
            make_df(spark, schema, rows).select(*named(v=expression))
        )
    ]


def evaluate_on_strings(spark, strings, expression):
    return evaluate(spark, "t string", [{"t": s} for s in strings], expression)


def test_money_validation_and_canonical_format(spark):
    values = list(map(amount, MONEY_STRINGS))
    assert evaluate_on_strings(spark, MONEY_STRINGS, money.is_money("t")) == [
        v is not None for v in values
    ]
    expected = [None if value is None else format_amount(value) for value in values]
    assert (
        evaluate_on_strings(spark, MONEY_STRINGS, money.canonical_money("t"))
        == expected
    )


def test_extreme_exponents_expand_to_plain_notation_or_raise(spark):
    strings = [
        "1e1000001",
        "-2.50e-1000002",
        "0e1000000000000000000",
        "-.0E-" + "9" * 60,
    ]
    expected = ["1" + "0" * 1_000_001, "-0." + "0" * 1_000_001 + "25", "0", "0"]
    assert evaluate_on_strings(spark, strings, money.canonical_money("t")) == expected
    strings += [f"10e{2**63 - 1}", "1e" + "9" * 60]
    decimals = evaluate_on_strings(
        spark, strings, money.to_exact_decimal("t", DecimalType(38, 2))
    )
    assert decimals == [None, None, 0, 0, None, None]
    for oversized in ("1e9999999999", *strings[-2:]):
        with pytest.raises(Exception, match="too long to be written in plain notation"):
            evaluate_on_strings(spark, [oversized], money.canonical_money("t"))


def test_money_equality_is_exact_for_arbitrarily_long_exponents(spark):
    boundaries = [
        sign * n
        for n in (10**18, 2**63, 10**19, 3 * 10**36, 10**70)
        for sign in (1, -1)
    ]
    amounts = [
        (f"{digits}e{boundary + offset:+075d}", boundary + offset + shift)
        for boundary in boundaries
        for offset in (-2, -1, 0, 1)
        for digits, shift in (("7", 0), ("700", 2), ("0.7", -1))
    ]
    pairs = list(product(amounts, amounts))
    rows = [{"a": a, "b": b} for (a, _), (b, _) in pairs]
    actual = evaluate(spark, "a string, b string", rows, money.money_equals("a", "b"))
    assert actual == [a == b for (_, a), (_, b) in pairs]


def test_money_equality_ignores_scale_and_never_rounds(spark):
    pairs = [{"a": a, "b": b} for a, b in product(MONEY_STRINGS, MONEY_STRINGS)]
    values = [(amount(pair["a"]), amount(pair["b"])) for pair in pairs]
    expected = [None if None in (a, b) else a == b for a, b in values]
    assert (
        evaluate(spark, "a string, b string", pairs, money.money_equals("a", "b"))
        == expected
    )


@pytest.mark.parametrize(("precision", "scale"), [(12, 2), (38, 2), (3, 0)])
def test_exact_decimal_neither_rounds_nor_overflows(spark, precision, scale):
    def exact_or_none(value):
        unscaled = None if value is None else value * 10**scale
        fits = (
            unscaled is not None
            and unscaled.denominator == 1
            and abs(unscaled) < 10**precision
        )
        return value if fits else None

    actual = evaluate_on_strings(
        spark, MONEY_STRINGS, money.to_exact_decimal("t", DecimalType(precision, scale))
    )
    assert actual == [
        exact_or_none(amount(money_string)) for money_string in MONEY_STRINGS
    ]


def evaluate_sum_checks(spark, rows, quantity):
    sum_check = money.build_sum_check(
        "lines", "total", "line.price", "line.units" if quantity else "'1'"
    )
    df = make_df(
        spark, "lines array<struct<price:string,units:string>>, total string", rows
    )
    return [
        row["holds"]
        for row in collect_rows(money.with_sum_check(df, sum_check, "holds"))
    ]


@pytest.mark.parametrize("quantity", [None, "units"])
def test_sums_are_exact_at_any_scale(spark, quantity):
    rng = random.Random(5)
    valid_prices = [price for price in MONEY_STRINGS if amount(price) is not None]
    rows, expected = [], []
    for _ in range(400):
        units = [
            rng.choice([1, -3, 0, 2**31, 10**40 + 1]) for _ in range(rng.randrange(5))
        ]
        lines = [{"price": rng.choice(valid_prices), "units": str(n)} for n in units]
        total = sum(
            amount(x["price"]) * int(x["units"] if quantity else 1) for x in lines
        )
        error = rng.choice([0, 0, Fraction(1, 100), Fraction(-1, 10**60), 10**30])
        rows.append({"lines": lines, "total": format_amount(Fraction(total + error))})
        expected.append(error == 0)
    rows += [
        {"lines": [{"price": "x", "units": "1"}], "total": "1"},
        {"lines": [], "total": None},
    ]
    assert evaluate_sum_checks(spark, rows, quantity) == [*expected, None, None]


def test_sums_handle_very_long_factors_and_large_exponent_gaps(spark):
    nines, exponent = "9" * 50_000, 10**30
    square = "9" * 49_999 + "8" + "0" * 49_999 + "1"
    cancelling = [(f"5e{exponent}", "2"), ("1e-9", "1"), (f"1e{exponent + 1}", "-1")]
    cases = [([(nines, nines)], square), ([(nines, nines)], square + ".1")]
    cases += [
        (cancelling, "1e-9"),
        (cancelling[:2], "1e-9"),
        (cancelling[:2], f"1e{exponent + 1}"),
    ]
    rows = [
        {"lines": [{"price": p, "units": n} for p, n in ls], "total": t}
        for ls, t in cases
    ]
    assert evaluate_sum_checks(spark, rows, "units") == [
        True,
        False,
        True,
        False,
        False,
    ]


def test_normalization_trims_only_spaces_and_uses_unicode_case_mapping(spark):
    strings = [" \tStraße\u00a0 ", "İ", "  "]
    assert evaluate_on_strings(spark, strings, text.normalize_status("t")) == [
        "\tSTRASSE\u00a0",
        "İ",
        "",
    ]
    emails = [s.strip(" ").lower() for s in strings]
    assert evaluate_on_strings(spark, strings, text.normalize_email("t")) == emails
    assert evaluate_on_strings(spark, ["  "], text.full_name("t", "' Morrow '")) == [
        " Morrow"
    ]


def test_utc_timestamps_round_trip_across_dst_transitions(spark):
    timestamps = [
        datetime(2025, month, day, hour, 45, 1, 999_999, tzinfo=UTC)
        for month, day in ((3, 9), (11, 2))
        for hour in range(8)
    ]
    strings = [f"{timestamp:%Y-%m-%dT%H:%M:%SZ}" for timestamp in timestamps]
    rows = [{"t": timestamp} for timestamp in timestamps]
    assert (
        evaluate(spark, "t timestamp", rows, times.format_utc_timestamp("t")) == strings
    )
    parsed = evaluate_on_strings(spark, strings, times.parse_utc_timestamp("t"))
    assert parsed == [timestamp.replace(microsecond=0) for timestamp in timestamps]


def test_rejects_malformed_and_naive_timestamps(spark):
    strings = [
        "2025-03-09 07:05:00Z",
        "2025-03-09T24:00:00Z",
        "2025-02-29T00:00:00Z",
        "2025-03-09",
    ]
    assert (
        evaluate_on_strings(spark, strings, times.parse_utc_timestamp("t"))
        == [None] * 4
    )
    with pytest.raises(ValueError, match="zone"):
        times.timestamp_literal(datetime(2025, 1, 1))


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text('\\u0AF"\x01\x7fé😀'), min_size=30, max_size=60))
def test_ascii_json_matches_stdlib_encoding(spark, strings):
    encoded = evaluate_on_strings(spark, strings, json_sql.ascii_json("struct(t)"))
    assert encoded == [json.dumps({"t": s}, separators=(",", ":")) for s in strings]


def test_json_readers_return_null_on_type_mismatch(spark):
    payloads = ["4", "4.0", "4e0", '"4"', "true", "null", "4 4"]
    payloads += ["9" * 50, "9" * 20 + ".0", f'"{"9" * 20}"']
    value = json_sql.extract_json("value")
    readers = f"array({json_sql.json_digits(value)}, {json_sql.json_string(value)})"
    df = make_df(spark, "t string", [{"t": payload} for payload in payloads])
    actual = dict(
        json_sql.with_parsed_json(df, "t", "value").selectExpr("t", readers).collect()
    )
    assert {payload: parsed for payload, parsed in actual.items() if any(parsed)} == {
        "4": ["4", None],
        '"4"': [None, "4"],
        "9" * 50: ["9" * 50, None],
        f'"{"9" * 20}"': [None, "9" * 20],
    }


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([*"[]{},: 01-.e", '"a"', '{"":', '"\\', "[1,", "null", "NaN"])
    )
)
def test_iterative_json_parser_matches_stdlib(fragments):
    try:
        actual = fold_json(
            "".join(fragments), json.loads, lambda members, depth: members
        )
    except ValueError:
        actual = INVALID_JSON
    assert actual == decode("".join(fragments))


def test_quoted_string_round_trips_through_sql_parser(spark):
    assert evaluate_on_strings(spark, [""], quoted("it's a \\n")) == ["it's a \\n"]
