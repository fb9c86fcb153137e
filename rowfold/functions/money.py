"""Exact comparison and arithmetic on monetary amounts stored as strings.

After trimming spaces, a valid money string has an optional sign, ASCII digits with at most one
decimal point, and an optional exponent. It may have any scale: `12.500` and `1250E-2` equal
`12.50`, while `12.5000000000000000000003` does not. Casting would round the last one into a false
match, so strings are cast only when known to fit and are otherwise processed as digit strings.

Every function returns null for invalid amounts.
"""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DecimalType

from rowfold.functions.sql import let, struct_of
from rowfold.functions.unbounded import sum_of_products_equals
from rowfold.operators.frames import with_columns_computed_once

_MONEY_PATTERN = r"r'^ *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+\z'"
_MAX_STRING_LENGTH = 2**31 - 1


class _DecimalParts(NamedTuple):
    """A valid amount as `sign digits * 10^(exponent + shift)`, with the exponent as written.

    `digits` has no leading or trailing zeros and is empty when the amount is zero.
    """

    sign: str
    digits: str
    exponent: str
    shift: str

    @property
    def place(self) -> str:
        """The base-10 exponent of the last digit, or null if it overflows 64 bits."""
        return f"try_add(try_cast({self.exponent} AS BIGINT), {self.shift})"


def _parts(text: str) -> _DecimalParts:
    normalized = f"replace(trim({text}), 'E', 'e')"
    mantissa = f"substring_index({normalized}, 'e', 1)"
    trimmed_digits = f"trim(TRAILING '0' FROM replace({mantissa}, '.'))"
    return _DecimalParts(
        sign=f"IF(startswith(ltrim({text}), '-'), '-', '')",
        digits=f"trim(LEADING '+-0' FROM {trimmed_digits})",
        exponent=f"split_part(concat({normalized}, 'e0'), 'e', 2)",
        shift=f"(length(substring_index({mantissa}, '.', 1)) - length({trimmed_digits}))",
    )


def _is_short_decimal(text: str, integer_digits: int, scale: int) -> str:
    """Check that the string has no exponent and fits the digit limits (the common fast path)."""
    return rf"{text} RLIKE r'^ *+[+-]?\d{{1,{integer_digits}}}+(\.\d{{0,{scale}}}+0{{0,9}}+)? *+\z'"


def is_money(text: str) -> str:
    """Check whether `text` is a valid money string. Never evaluates to null."""
    return f"coalesce({text} RLIKE {_MONEY_PATTERN}, false)"


def all_have_two_decimals(*arrays: str) -> str:
    """Check that all valid amounts in the arrays are formatted as scale-2 decimals, like `12.50`.

    One regex match on the concatenated strings is much cheaper than one per element.
    """
    return rf"concat_ws(',', {', '.join(arrays)}) RLIKE r'^(?:(?:0|[1-9]\d*+)\.\d\d,?)*+\z'"


def _comparison_key(text: str) -> str:
    parts = _DecimalParts(*(f"m.{name}" for name in _DecimalParts._fields))
    exponent = f"nvl(string({parts.place}), {_add_to_big_integer(parts.exponent, parts.shift)})"
    key_expr = f"IF(m.digits = '', '0', concat(m.sign, m.digits, 'e', {exponent}))"
    return f"IF({is_money(text)}, {let('m', struct_of(**_parts(text)._asdict()), key_expr)}, NULL)"


def _add_to_big_integer(digits: str, addend: str) -> str:
    """Add the 32-bit `addend` to `digits`, a signed integer string of at least 19 digits."""
    is_negative = f"startswith({digits}, '-')"
    low = f"bigint(right({digits}, 18)) + IF({is_negative}, -{addend}, {addend})"
    # A carry propagates through the high part's trailing nines, a borrow through trailing zeros.
    prefix = "rtrim(array('0', '', '9')[n.carry + 1], n.high)"
    adjusted_prefix = "left(stem, length(stem) - 1) || (int(right(stem, 1)) + n.carry)"
    high = let(
        "stem",
        prefix,
        f"rpad({adjusted_prefix}, length(n.high), IF(n.carry > 0, '0', '9'))",
    )
    parts_struct = struct_of(
        high=f"'0' || ltrim('+-', left({digits}, length({digits}) - 18))",
        carry=f"int({low} >= {10**18}) - int({low} < 0)",
        low=f"lpad(pmod({low}, {10**18}), 18, '0')",
    )
    return let(
        "n", parts_struct, f"IF({is_negative}, '-', '') || ltrim('0', {high} || n.low)"
    )


def money_equals(left: str, right: str) -> str:
    """Check whether two money strings are numerically equal."""
    return (
        f"IF({left} = {right} AND {is_money(left)}, true,"
        f" {_comparison_key(left)} = {_comparison_key(right)})"
    )


def to_exact_decimal(text: str, decimal_type: DecimalType) -> str:
    """Cast the amount to `decimal_type`, or return null if it would round or overflow."""
    parts = _parts(text)
    sql_type = decimal_type.simpleString()
    return f"""try_cast(CASE
        WHEN {_is_short_decimal(text, decimal_type.precision, decimal_type.scale)} THEN {text}
        WHEN NOT {is_money(text)} THEN NULL
        WHEN {parts.digits} = '' THEN '0'
        WHEN {parts.place} >= {-decimal_type.scale} AND {parts.place} < {decimal_type.precision}
            THEN concat({parts.sign}, {parts.digits}, 'e', {parts.place})
    END AS {sql_type})"""


def canonical_money(text: str) -> str:
    """Normalize an amount to its canonical form: plain notation with no redundant characters.

    `+012.500` becomes `12.5` and any zero becomes `0`. An amount that would exceed the maximum
    string length, such as `1e9999999999`, fails the job.
    """
    parts = _parts(text)
    parts_struct = struct_of(sign=parts.sign, digits=parts.digits, place=parts.place)
    formatted = f"""CASE
        WHEN m.digits = '' THEN '0'
        WHEN nvl(abs(double(m.place)) + length(m.digits) + 3 > {_MAX_STRING_LENGTH}, true)
            THEN raise_error('an amount is too long to be written in plain notation')
        WHEN m.place >= 0 THEN concat(m.sign, m.digits, repeat('0', int(m.place)))
        WHEN -m.place >= length(m.digits)
            THEN concat(m.sign, '0.', lpad(m.digits, int(-m.place), '0'))
        ELSE concat(m.sign, overlay(m.digits, '.', int(length(m.digits) + m.place + 1), 0))
    END"""
    return rf"""CASE
        WHEN {text} RLIKE r'^[1-9]\d*+\.\d*+\z'
            THEN trim(TRAILING '.' FROM trim(TRAILING '0' FROM {text}))
        WHEN {is_money(text)} THEN {let("m", parts_struct, formatted)}
    END"""


def build_sum_check(lines: str, total: str, amount: str, quantity: str = "'1'") -> str:
    """Build a check, evaluated by `with_sum_checks`, that the `lines` array sums to `total`.

    `amount` and `quantity` are expressions for the two factors of each `line`, as money strings.
    """
    terms = f"transform({lines}, line -> {struct_of(quantity=quantity, amount=amount)})"
    return struct_of(terms=terms, total=total)


def with_sum_checks(rows: DataFrame, checks: str, output_col: str) -> DataFrame:
    """Add a boolean array showing whether each `build_sum_check` in `checks` matches exactly.

    Typical amounts use Spark decimals. Only sums that do not fit fall back to a Python UDF.
    """
    quantity_fits = f"(t.quantity = '1' OR {_is_short_decimal('t.quantity', 9, 0)})"
    term_fits = f"{_is_short_decimal('t.amount', 14, 4)} AND {quantity_fits}"
    product = "CAST(t.amount AS DECIMAL(18, 4)) * CAST(t.quantity AS DECIMAL(9, 0))"
    native_expr = f"""IF({_is_short_decimal("s.total", 34, 4)} AND forall(s.terms, t -> {term_fits}),
        aggregate(s.terms, CAST(0 AS DECIMAL(38, 4)), (sum, t) -> sum + {product})
            = try_cast(s.total AS DECIMAL(38, 4)),
        NULL)"""
    is_valid_term = f"{is_money('t.amount')} AND {is_money('t.quantity')}"
    is_valid = f"{is_money('s.total')} AND forall(s.terms, t -> {is_valid_term})"
    unresolved_checks = f"transform({checks}, (s, i) -> IF(_settled[i] IS NULL AND {is_valid}, s, NULL))"
    fallback_input = let(
        "open", unresolved_checks, "IF(exists(open, s -> s IS NOT NULL), open, NULL)"
    )
    native_df = with_columns_computed_once(
        rows, _settled=f"transform({checks}, s -> {native_expr})"
    )
    fallback_results = _long_sums(
        F.expr(f"IF(exists(_settled, x -> x IS NULL), {fallback_input}, NULL)")
    )
    coalesced_expr = "transform(_settled, (settled, i) -> nvl(settled, _worked_out[i]))"
    checked_df = with_columns_computed_once(
        native_df.withColumn("_worked_out", fallback_results),
        **{output_col: coalesced_expr},
    )
    return checked_df.drop("_settled", "_worked_out")


def with_sum_check(rows: DataFrame, check: str, output_col: str) -> DataFrame:
    """Add a boolean column showing whether a single `build_sum_check` matches exactly."""
    return with_sum_checks(rows, f"array({check})", output_col).withColumn(
        output_col, F.col(output_col)[0]
    )


@F.arrow_udf(ArrayType(BooleanType()))
def _long_sums(rows: pa.Array) -> pa.Array:
    def evaluate_check(check: dict | None) -> bool | None:
        if check is None:
            return None
        factor_pairs = [(term["quantity"], term["amount"]) for term in check["terms"]]
        return sum_of_products_equals(factor_pairs, check["total"])

    if rows.null_count == len(rows):
        return pa.nulls(len(rows), pa.list_(pa.bool_()))
    results = [
        checks and list(map(evaluate_check, checks)) for checks in rows.to_pylist()
    ]
    return pa.array(results, pa.list_(pa.bool_()))
