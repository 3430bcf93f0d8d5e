"""Tests for strict field and JSON parsing. All malformed inputs are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions.json_text import (
    follows_json_grammar,
    is_json,
    extract_member_by_tokens,
)
from ledgerlens.functions.literals import literal_array
from ledgerlens.functions.text_forms import parse_field
from ledgerlens.ingest.checks import check_json_payloads
from ledgerlens.ingest.feed import load_txn_feed
from ledgerlens.plans.ledger import payload_forensics
from ledgerlens.schema import MONEY, TIME, Field
from tests.comparing import collect_rows, collect_values

JSON_TOKENS = (
    *"{}[],:\"\\ \n\t'-.e01",
    '"a"',
    "true",
    "null",
    "NaN",
    "\\u00e9",
    "\x00",
    "\xa0",
    "/*",
)


def evaluate(spark, texts, column_fn) -> dict:
    texts_df = spark.range(1).select(
        F.explode(literal_array(texts, "string")).alias("text")
    )
    return dict(texts_df.select("text", column_fn(F.col("text"))).collect())


def python_accepts_json(text: str) -> bool:
    try:
        json.loads(text, parse_constant=int)
    except ValueError:
        return False
    return True


@pytest.mark.parametrize(
    ("field", "accepted", "refused"),
    [
        (
            Field("n", "bigint"),
            {"-07": -7, "9" * 18: 10**18 - 1},
            ["", "+1", "1\n", "٣", "1" * 19],
        ),
        (
            Field("n", MONEY),
            {"-1.5": Decimal("-1.5")},
            ["1.", ".5", "1.005", "1e2", " 1", "1" * 17],
        ),
        (Field("n", "decimal(5,2)"), {"999.99": Decimal("999.99")}, ["1000", "0001"]),
        (Field("n", "boolean"), {"0": False, "1": True}, ["true", "01"]),
        (
            Field("n", "date"),
            {"2024-02-29": date(2024, 2, 29)},
            ["1500-02-29", "0999-01-01", "2024"],
        ),
        (
            Field("n", TIME),
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2024-03-10",
                "2024-03-10T02:30:00",
                "2024-03-10 24:00:00",
                "2024-03-10 02:30:00.5",
            ],
        ),
        (
            Field("n", max_length=2),
            {"😀😀": "😀😀", "": "", " a": " a"},
            ["abc", "ab "],
        ),
        (Field("n", choices=("ok", "no")), {"OK": "ok"}, ["ok ", "", "oK", "okno"]),
    ],
)
def test_parse_field_requires_full_match(spark, field, accepted, refused):
    expected = accepted | dict.fromkeys(refused)
    assert evaluate(spark, expected, lambda text: parse_field(text, field)) == expected


@pytest.mark.parametrize("test", [is_json, follows_json_grammar])
def test_json_validation_matches_python_on_all_short_token_sequences(spark, test):
    texts = [
        "".join(tokens)
        for length in range(4)
        for tokens in product(JSON_TOKENS, repeat=length)
    ]
    assert evaluate(spark, texts, test) == {
        text: python_accepts_json(text) for text in texts
    }


@st.composite
def damaged_json(draw) -> list[str]:
    scalars = (
        st.none() | st.booleans() | st.integers() | st.floats() | st.text(max_size=5)
    )
    values = st.recursive(
        scalars,
        lambda children: st.lists(children) | st.dictionaries(st.text(), children),
    )
    text = json.dumps(draw(values), ensure_ascii=False)
    token = draw(st.sampled_from(JSON_TOKENS))
    mutations = product(range(len(text) + 1), (0, 1))
    return [
        text,
        *(text[:offset] + token + text[offset + skip :] for offset, skip in mutations),
    ]


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(damaged_json())
def test_json_validation_matches_python_on_mutated_documents(spark, texts):
    for validator in (is_json, follows_json_grammar):
        assert evaluate(spark, texts, validator) == {
            text: python_accepts_json(text) for text in texts
        }


def test_long_payloads_are_fully_validated(spark):
    text = json.dumps({"trace": [{"note": 'it\'s "fine"\n'}] * 20_000})
    assert evaluate(spark, [text, text[:-1], text + "]"], is_json) == {
        text: True,
        text[:-1]: False,
        text + "]": False,
    }


# Valid JSON values that exceed the limits of Spark's built-in parser.
EXTREME_JSON_INPUTS = (
    "7" * 1_001,
    '[{"a":' * 10_000 + "0" + "}]" * 10_000,
    f'{{"{"n" * 50_001}":0}}',
)


@pytest.mark.parametrize("value", EXTREME_JSON_INPUTS, ids=["number", "depth", "name"])
def test_extreme_payloads_are_validated_loaded_and_parsed(spark, bank, value):
    valid_json = f'{{"x":{value},"terminal":{{"entry":"chip"}},"auth":{{"code":"00"}}}}'
    payloads = [
        {"txn_raw_json": text}
        for text in (valid_json, valid_json[:-1], valid_json[:-1] + "]")
    ]
    feed = [{**payload, "transaction_id": 7 + n} for n, payload in enumerate(payloads)]
    source = bank(accounts=[{}], txns=payloads, txn_feed=feed)
    invalid_payloads = set(
        collect_values(check_json_payloads(spark, source), "bad_value")
    )
    assert len(invalid_payloads) == 2 and valid_json not in invalid_payloads
    verdicts = collect_rows(load_txn_feed(spark, source), "feed_id", "verdict")
    assert verdicts == [(1, "loaded"), (2, "bad_json"), (3, "bad_json")]
    extracted_rows = collect_rows(
        payload_forensics(spark, source), "entry_mode", "auth_code", "txn_count"
    )
    assert extracted_rows == [("chip", "00", 1), (None, None, 2)]


def test_extract_member_by_tokens_matches_only_requested_path(spark):
    expected = {
        '{"a":{"b":"x"}}': "x",
        ' { "z" : [1, {"b":2}], "\\u0061" : { "c":{"b":3}, "b" :\n"\\"é\\u00e9:" } }': '"éé:',
        '{"a":{"b":-' + "9" * 2_000 + "}}": "-" + "9" * 2_000,
        '{"a":{"b":""},"z":[5]}': "",
        '{"a":{"b":"null","c":"b"}}': "null",
        **dict.fromkeys(
            ['{"a":{"b":null}}', '{"a":[{"b":1}]}', '[{"a":{"b":1}}]', '"a"']
        ),
        **dict.fromkeys(
            ['{"a":1,"z":{"b":2}}', '{"a":{},"b":1}', '{"A":{"b":1}}', '{"a":[1]}']
        ),
    }
    assert (
        evaluate(spark, expected, lambda text: extract_member_by_tokens(text, "a", "b"))
        == expected
    )
