"""Python fallbacks for deeply nested JSON and arbitrary-precision amounts beyond Spark's limits."""

import decimal
import hashlib
import json
import re
from collections.abc import Callable, Iterable
from decimal import Decimal
from typing import Any

# A Unicode noncharacter that prefixes values encoded as strings. A one-letter type tag follows it.
ESCAPE_MARKER = "\ufdd0"
INTEGER, STRING, DIGEST = "i", "s", "d"

# Variants are built recursively, and a few hundred levels can overflow an executor's stack.
MAX_NESTING_DEPTH = 100

# The limits of Spark's JSON parser.
_MAX_FIELD_NAME_LENGTH = 50_000
_MAX_NUMBER_LENGTH = 1000

_TOKEN_PATTERN = re.compile(
    r"""[ \t\n\r]*+(?:(?P<sign>[][{}:,])|(?P<scalar>true|false|null
        |"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"
        |-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?))""",
    re.VERBOSE,
)
_EXACT_CONTEXT = decimal.Context(
    prec=decimal.MAX_PREC, Emax=decimal.MAX_EMAX, Emin=decimal.MIN_EMIN
)


def fold_json(
    text: str,
    on_scalar: Callable[[str], Any],
    on_container: Callable[[list | dict, int], Any],
) -> Any:
    """Parse one JSON value without recursion, or raise `ValueError`.

    `on_scalar` receives each raw scalar token. `on_container` receives each array or object, built
    from the callback results for its members, and its depth. Duplicate keys keep the last value.
    """
    position, stack = 0, []

    def consume(*delimiters: str) -> str | None:
        """Consume the next token if it is one of `delimiters`, or a scalar if none are given."""
        nonlocal position
        match = _TOKEN_PATTERN.match(text, position)
        if not match or (
            match["sign"] not in delimiters if delimiters else match["sign"]
        ):
            return None
        position = match.end()
        return match["sign"] or match["scalar"]

    def expect(result: Any) -> Any:
        if not result:
            raise ValueError(f"not JSON at character {position}")
        return result

    def begin_member(members: list | dict) -> None:
        key = None
        if isinstance(members, dict):
            key = expect(consume())
            expect(key.startswith('"') and consume(":"))
        stack.append((members, key))

    while True:
        if open_bracket := consume("[", "{"):
            members = [] if open_bracket == "[" else {}
            if not consume("]" if open_bracket == "[" else "}"):
                begin_member(members)
                continue
            value = on_container(members, len(stack))
        else:
            value = on_scalar(expect(consume()))
        while stack:
            members, key = stack.pop()
            if key:
                members[json.loads(key)] = value
            else:
                members.append(value)
            if expect(consume(",", "}" if key else "]")) == ",":
                begin_member(members)
                break
            value = on_container(members, len(stack))
        else:
            expect(not text[position:].strip(" \t\n\r"))
            return value


def normalize_for_variant(text: str) -> str | None:
    """Rewrite JSON so that a variant represents it accurately, or return None if it is invalid.

    Long integers and strings that start with `ESCAPE_MARKER` become tagged strings. Deeply nested
    containers and very long keys become tagged digests, so they still compare by content. Values
    that Spark parses correctly are preserved, so they equal their natively parsed counterparts.
    """

    def encode_tagged(tag: str, content: str) -> str:
        return json.dumps(ESCAPE_MARKER + tag + content)

    def encode_digest(content: str) -> str:
        return encode_tagged(DIGEST, hashlib.sha256(content.encode()).hexdigest())

    def encode_scalar(token: str) -> str:
        if token.startswith('"'):
            content = json.loads(token)
            return (
                encode_tagged(STRING, content)
                if content.startswith(ESCAPE_MARKER)
                else json.dumps(content)
            )
        if token.lstrip("-").isdigit():
            fits_int64 = len(token) <= 20 and -(2**63) <= int(token) < 2**63
            return token if fits_int64 else encode_tagged(INTEGER, token)
        if len(token) > _MAX_NUMBER_LENGTH:
            return f"{float(token):.17e}".replace("inf", "1e999")
        return token

    def encode_key(key: str) -> str:
        return (encode_digest if len(key) > _MAX_FIELD_NAME_LENGTH else str)(
            json.dumps(key)
        )

    def encode_container(members: list | dict, depth: int) -> str:
        if isinstance(members, list):
            serialized = "[" + ",".join(members) + "]"
        else:
            serialized = (
                "{"
                + ",".join(f"{encode_key(k)}:{v}" for k, v in sorted(members.items()))
                + "}"
            )
        return encode_digest(serialized) if depth >= MAX_NESTING_DEPTH else serialized

    try:
        return fold_json(text, encode_scalar, encode_container)
    except ValueError:
        return None


def sum_of_products_equals(factor_pairs: Iterable[tuple[str, str]], total: str) -> bool:
    """Check whether the products of pairs of valid money strings sum to exactly `total`.

    Terms are added in ascending exponent order, and all digits below the next exponent must be
    zero. The cost therefore depends on the number of input digits, not on the exponent range.
    """

    def compute_term(*factors: str) -> tuple[Decimal, Decimal]:
        exponent, coefficient = Decimal(0), Decimal(1)
        for factor in factors:
            mantissa, _, factor_exponent = factor.strip(" ").lower().partition("e")
            integer_part, _, fractional_part = mantissa.partition(".")
            exponent += Decimal(factor_exponent or 0) - len(fractional_part)
            coefficient *= Decimal(integer_part + fractional_part)
        return exponent, coefficient

    with decimal.localcontext(_EXACT_CONTEXT):
        prev_exponent, residual = Decimal(0), Decimal(0)
        for exponent, coefficient in sorted(
            [compute_term("-1", total), *(compute_term(*pair) for pair in factor_pairs)]
        ):
            if residual:
                shift = exponent - prev_exponent
                if (
                    shift > residual.adjusted()
                    or (residual := residual.scaleb(-shift))
                    != residual.to_integral_value()
                ):
                    return False
            prev_exponent, residual = (
                exponent,
                residual.to_integral_value() + coefficient,
            )
        return not residual
