"""Sanitize valid JSON objects that exceed Spark's parser limits on nesting depth, number length or key length.

The text is tokenized with a regular expression, validated, and rewritten to fit the limits. This is slow, so it
is only a fallback for the few long lines that the parser rejects.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeline.functions.arrays import let, running_sums

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
# An object key and its colon form a single token. Tokenization stops at the first invalid token.
_TOKEN = (
    rf"\G{_SPACE}(?:{_STRING}(?:{_SPACE}:)?+|{_NUMBER}|true|false|null|[\[\]{{}},])"
)

_MAX_DEPTH = 100
_MAX_TOKEN_CHARS = 500

# The JSON grammar as a pushdown automaton: maps stack top + token type (v for a scalar) to the top's replacement.
# Stack symbols: S is the start and E the end. In an object, n expects a key, : a value and o a comma or closing brace;
# in an array, e expects a value and a expects a comma or closing bracket. { and [ mark a container that is still empty.
_TRANSITIONS = {
    **{
        "S{": "{E",
        "{}": "",
        "{:": ":",
        "n:": ":",
        "o,": "n",
        "o}": "",
        "[]": "",
        "a,": "e",
        "a]": "",
    },
    **{
        top + kind: kind.strip("v") + next_state
        for top, next_state in (":o", "[a", "ea")
        for kind in "v{["
    },
}


def sanitize_json_object(text: Column) -> Column:
    """Rewrite ``text`` so that Spark can parse it, or return null if it is not exactly one standard JSON object.

    Content nested over 100 levels deep is dropped, long numbers are rounded to doubles, and long keys become empty.
    """

    def validate_and_truncate(tokens: Column, kinds: Column) -> Column:
        is_fully_tokenized = F.array_join(tokens, "") == F.rtrim(text, F.lit(" \t\r\n"))
        return F.when(
            is_fully_tokenized & _is_valid_object(kinds), _truncate_json(tokens, kinds)
        )

    def classify_tokens(tokens: Column) -> Column:
        return F.transform(
            tokens,
            lambda token: F.regexp_replace(
                F.substring(token, -1, 1), r"[^\[\]{},:]", "v"
            ),
        )

    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 0)
    return let(
        tokens,
        lambda arr: let(
            classify_tokens(arr), lambda kinds: validate_and_truncate(arr, kinds)
        ),
    )


def _is_valid_object(kinds: Column) -> Column:
    table = F.from_json(F.lit(json.dumps(_TRANSITIONS)), "map<string, string>")

    def apply_transition(stack: Column, kind: Column) -> Column:
        return F.concat(
            F.try_element_at(table, F.concat(F.substring(stack, 1, 1), kind)),
            F.substr(stack, F.lit(2)),
        )

    return F.aggregate(kinds, F.lit("S"), apply_transition) == "E"


def _truncate_json(tokens: Column, kinds: Column) -> Column:
    def truncate_token(token: Column, depth: Column) -> Column:
        rounded = F.replace(
            token.try_cast("double").cast("string"), F.lit("Infinity"), F.lit("1e999")
        )
        return (
            F.when(depth - token.rlike(r"[\[{]\z").cast("int") >= _MAX_DEPTH, "")
            .when((F.length(token) <= _MAX_TOKEN_CHARS) | token.endswith('"'), token)
            .otherwise(
                F.coalesce(
                    rounded,
                    F.regexp_replace(token, f'(?s)".{{{_MAX_TOKEN_CHARS},}}"', '""'),
                )
            )
        )

    depth_deltas = F.transform(
        kinds,
        lambda kind: kind.isin("{", "[").cast("int") - kind.isin("}", "]").cast("int"),
    )
    return F.array_join(
        F.zip_with(tokens, running_sums(depth_deltas), truncate_token), ""
    )
