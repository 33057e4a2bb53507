"""Tests for JSON that exceeds the default parser's limits or precision. Payloads are synthetic."""

import hashlib
import json
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfhourly import feeds
from halfhourly.functions import documents
from halfhourly.functions.exact_json import canonicalise, is_json, parse_json_tree
from halfhourly.operators.frames import literal_table
from halfhourly.plans.audits.records import feed_records
from halfhourly.plans.audits.snapshots import content_changes, schema_drift
from tests.samples import rows, snapshots

RECEIVED = "2025-07-01T09:00Z"
SCALARS = st.none() | st.booleans() | st.integers() | st.text()
VALUES = st.recursive(
    SCALARS | st.floats(allow_nan=False, allow_infinity=False),
    lambda children: st.lists(children, max_size=4)
    | st.dictionaries(st.text(), children, max_size=4),
    max_leaves=12,
)


def stored(spark, payloads, feed=feeds.IMBALANCE):
    return snapshots(spark, *((feed, RECEIVED, payload) for payload in payloads))


def nested(depth: int, inner_json: str, whitespace: str = "") -> str:
    return f'{{"a":{whitespace}[' * (depth // 2) + inner_json + "]}" * (depth // 2)


def canonicalize(text: str) -> str:
    return canonicalise(text, parse_json_tree(text))


@given(VALUES)
def test_canonical_json_ignores_formatting_and_preserves_value(value):
    text = json.dumps(value)
    reformatted = json.dumps(value, indent=1, sort_keys=True, ensure_ascii=False)
    assert canonicalize(text) == canonicalize(reformatted)
    round_tripped, original = (
        json.loads(t, parse_float=Decimal) for t in (canonicalize(text), text)
    )
    assert round_tripped == original


@settings(max_examples=2000)
@given(
    st.lists(
        st.sampled_from([*'[]{},: "\\-01.e', '"k"', '"k":', "[1]", "null"]), max_size=7
    )
)
def test_parse_json_tree_accepts_same_inputs_as_python_parser(tokens):
    text = "".join(tokens)
    for candidate in (text, f"[{text}]", f'{{"k":{text}}}', f"{{{text}}}"):
        assert (parse_json_tree(candidate) is not None) == is_json(candidate)


def test_jvm_and_python_parsers_produce_same_hash(spark):
    payloads = [
        "-0",
        "-0.0",
        "100",
        "1.500",
        "0." + "0" * 35 + "1",
        "9" * 38,
        "1" + "0" * 37,
    ]
    payloads += ['{"￿":1,"𝄞":2,"":3}', '"\\/\\u007f\\u001f\\u0041\\b "']

    @settings(max_examples=200, database=None, suppress_health_check=list(HealthCheck))
    @given(VALUES)
    def generate_payloads(value):
        payloads.append(json.dumps(value, ensure_ascii=False))

    generate_payloads()
    actual = rows(content_changes(stored(spark, payloads)), "id", "content_hash")
    expected = [
        hashlib.sha256(canonicalize(payload).encode()).hexdigest()
        for payload in payloads
    ]
    assert [content_hash for _, content_hash in actual] == expected


def test_content_hashes_match_iff_json_values_are_equal(spark):
    long_key = "k" * 60_000
    long_decimal = "1." + "0" * 40
    equivalence_classes = [
        ["1.00000000000000001e0", "1.00000000000000001"],
        ["1.00000000000000002e0"],
        [long_decimal + "1", f" {long_decimal}10"],
        [long_decimal + "2"],
        ["1e400", "10E+399"],
        ["2e400"],
        ['"Infinity"'],
        ['"1e400"'],
        ["1e" + "7" * 5000],
        ["1e" + "7" * 4999 + "8"],
        ['"\\ud800"', '"\\uD800"'],
        ['"?"'],
        ['"\\ud834\\udd1e"', '"𝄞"'],
        [nested(100_000, '{"x":1,"y":2}'), nested(100_000, '{"y":2,"x":1}', " ")],
        [nested(100_000, '{"x":1,"y":3}')],
        [nested(100_000, "1,")],
        [nested(100_000, "1, ")],
        [
            f'{{"{long_key}a":1,"b":{"7" * 5000}}}',
            f'{{"b": {"7" * 5000}, "{long_key}a": 1}}',
        ],
        [f'{{"{long_key}b":1,"b":{"7" * 5000}}}'],
    ]
    changes_df = content_changes(
        stored(spark, [text for group in equivalence_classes for text in group])
    )
    _, hashes, changed = zip(*rows(changes_df, "id", "content_hash", "changed"))
    assert list(changed) == [
        i == 0 for group in equivalence_classes for i in range(len(group))
    ]
    assert len(set(hashes)) == len(equivalence_classes)


def test_feed_records_preserves_deep_nesting_and_numeric_precision(spark):
    raw_records = [
        nested(1200, "1", " "),
        '{"b": 1.00000000000000001e0, "a": "]"}',
        "null",
        "2E400",
    ]
    payloads = [f'{{"x": [0], "data": [ {" , ".join(raw_records)}\n]}}']
    payloads += ['{"data": [{"b": 1.50, "a": 2}]}']
    payloads += ['{"data": {"a": 1e0}}', '{"data": [1e0', "[1e0]"]
    imbalance_df = stored(spark, payloads)
    assert rows(
        feed_records(imbalance_df, feeds.IMBALANCE), "id", "record_no", "record"
    ) == [
        (1, 1, nested(1200, "1")),
        (1, 2, '{"a":"]","b":1.00000000000000001}'),
        (1, 3, "null"),
        (1, 4, "2e400"),
        (2, 1, '{"a":2,"b":1.5}'),
    ]
    verbatim_rows = rows(feed_records(imbalance_df, feeds.IMBALANCE, verbatim=True))
    assert [row[-1] for row in verbatim_rows] == [*raw_records, '{"b": 1.50, "a": 2}']
    generation_df = stored(spark, payloads[2:], feeds.GENERATION)
    assert rows(feed_records(generation_df, feeds.GENERATION), "record") == [
        ('{"a":1}',)
    ]


def test_schema_drift_preserves_very_long_keys(spark):
    key_a = "k" * 60_000 + "a"
    key_b = "k" * 60_000 + "b"
    responses = [
        (
            feeds.IMBALANCE,
            RECEIVED,
            {"data": [{key_a: 1, key_b: None}, 7, {key_a: {"inner": 1}}]},
        ),
        (feeds.PORTAL_DEMAND, RECEIVED, {"result": {"records": {key_b: 1}}}),
        (feeds.IMBALANCE, RECEIVED, f'{{"data": [{{"{key_a}": 1}}'),
    ]
    drift_df = schema_drift(snapshots(spark, *responses))
    assert rows(drift_df, "container", "record_key", "n_records", "n_snapshots") == [
        ("array", key_a, 2, 1),
        ("array", key_b, 1, 1),
        ("object", key_b, 1, 1),
    ]


def test_only_unparseable_or_possibly_lossy_payloads_fall_back_to_python(spark):
    payloads = ['{"by": "N2EXMIDP", "price": 12.5}', "{", "[1e3]"]
    payloads_df = literal_table(spark, enumerate(payloads), "id int, payload string")
    may_lose_precision = documents.may_lose_digits()
    result_df = documents.with_lossless_column(
        payloads_df, "where", F.lit("jvm"), may_lose_precision, lambda _: "python"
    )
    assert rows(result_df) == [(0, "jvm"), (1, "python"), (2, "python")]
