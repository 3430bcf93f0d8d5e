"""Strict RFC 8259 JSON parsing with no limit on nesting depth, number length or key length.

Spark's JSON parser is fast, but it accepts some malformed input and fails on very large values.
It is used as a fast path for clearly valid input; everything else falls back to a token parser.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent backtracking and stack overflows on long payloads.
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_LITERAL = (
    r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|true|false|null"
)
_WHITESPACE = r"[ \t\n\r]"

# Replacements that reduce JSON to a structural skeleton: `v` is a scalar or empty container,
# `(` opens an object and `;` separates its members.
_SKELETON_REPLACEMENTS = (
    (_STRING, '"'),
    (_LITERAL, "v"),
    (f"{_WHITESPACE}++", ""),
    (r'\{":', "("),
    (',":', ";"),
    (r'"|\[]|\{}', "v"),
)
_SKELETON = r"[\[(]*+v[\]}]*+(?:[,;][\[(]*+v[\]}]*+)*+"


def _matches_fully(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _wrap_in_array(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit("]"))


def _is_strict_json(text: Column) -> Column:
    """Check whether Spark's parser accepts `text` without relying on lenient parsing.

    Spark allows non-standard quoting and ignores content after the first value. The regex rejects
    the former. To reject the latter, the text is parsed inside both an array and an object, since
    no trailing content can close both. Most payloads lack the characters that trigger these checks.
    """
    wrapper_keys = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return (
        F.json_array_length(_wrap_in_array(text)).eqNullSafe(1)
        & (~text.contains("]") | wrapper_keys.isNotNull())
        & (
            _matches_fully(text, r"[^'\x00-\x1f]*+")
            | _matches_fully(text, f"""(?:[^"']++|{_STRING})*+""")
        )
    )


def follows_json_grammar(text: Column) -> Column:
    """Check whether `text` is a valid sequence of JSON tokens with balanced brackets."""
    skeleton = text
    for pattern, replacement in _SKELETON_REPLACEMENTS:
        skeleton = F.regexp_replace(skeleton, pattern, replacement)

    def update_stack(stack: Column, symbol: Column) -> Column:
        """Return the stack of open brackets, innermost first, or null after any mismatch."""
        matches_top = F.startswith(
            stack, F.translate(symbol, ",];}", "[[((").cast("binary")
        )
        return (
            F.when(symbol.isin("[", "("), F.concat(symbol.cast("binary"), stack))
            .when((symbol == "v") | (symbol.isin(",", ";") & matches_top), stack)
            .when(matches_top, F.substr(stack, F.lit(2)))
        )

    unclosed_brackets = F.aggregate(F.split(skeleton, ""), F.lit(b""), update_stack)
    return (
        _matches_fully(text, rf"(?:{_WHITESPACE}|[\[\]{{}}:,]|{_STRING}|{_LITERAL})*+")
        & _matches_fully(skeleton, _SKELETON)
        & unclosed_brackets.eqNullSafe(F.lit(b""))
    )


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one valid JSON value."""
    return _is_strict_json(text) | follows_json_grammar(text)


def extract_member_by_tokens(text: Column, *path: str) -> Column:
    """Extract the member at `path` by scanning tokens, as the fallback for `extract_json_members`.

    Assumes `text` is valid JSON.
    """

    def decode_token(token: Column) -> Column:
        return F.when(
            token.contains("\\"), F.get_json_object(_wrap_in_array(token), "$[0]")
        ).when(token != "null", F.btrim(token, F.lit('"')))

    def update_state(state: Column, token: Column) -> Column:
        """Consume one token. `on_path` is the length of the currently matched prefix of `path`."""
        depth = state["depth"]
        matched_depth = state["on_path"]
        key = decode_token(F.regexp_extract(token, _STRING, 0))
        matches_path = (matched_depth >= depth - 1) & (
            key == F.get(F.lit(list(path)), depth - 1)
        )
        next_matched_depth = F.when(matches_path, depth).otherwise(
            F.least(matched_depth, depth - 1)
        )
        return (
            F.when(token.isin("[", "{"), state.withField("depth", depth + 1))
            .when(token.isin("]", "}"), state.withField("depth", depth - 1))
            .when(token.endswith(":"), state.withField("on_path", next_matched_depth))
            .when(
                (depth == len(path)) & (matched_depth == depth),
                state.withField("found", token),
            )
            .otherwise(state)
        )

    token_pattern = rf"[\[\]{{}}]|{_STRING}(?:{_WHITESPACE}*+:)?|{_LITERAL}"
    initial_state = F.expr("struct(0 AS depth, 0 AS on_path, string(null) AS found)")
    tokens = F.regexp_extract_all(text, F.lit(token_pattern), 0)
    return F.aggregate(
        tokens, initial_state, update_state, lambda state: decode_token(state["found"])
    )


def extract_json_members(text: Column, **paths: tuple[str, ...]) -> Column:
    """Extract the string or number at each key path into a struct of string fields.

    A missing member or JSON null produces a null field. Malformed JSON produces a null struct.
    """
    native_fields = (
        F.get_json_object(text, f"$.{'.'.join(p)}").alias(name)
        for name, p in paths.items()
    )
    fallback_fields = (
        extract_member_by_tokens(text, *path).alias(name)
        for name, path in paths.items()
    )
    return F.when(_is_strict_json(text), F.struct(*native_fields)).when(
        follows_json_grammar(text), F.struct(*fallback_fields)
    )
