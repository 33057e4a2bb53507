"""Strict parsing of JSON documents.

Payloads are parsed into variants rather than structs: a variant preserves the full precision of a
plain number, and a malformed array element becomes null without affecting the other elements.

Code that outputs entire values or keys uses ``with_lossless_column``, which falls back to
``exact_json`` for the few payloads that a variant can't represent exactly.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from halfhourly.session import built_once

ANY_OBJECT = "struct<>"
DOCUMENT_COLUMN = "_document"

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
_STRICT_UNLIMITED_JSON_OPTIONS = {
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
    **dict.fromkeys(["allowSingleQuotes", "allowNonNumericNumbers"], "false"),
}
# No model reads values nested this deeply or with keys this long.
_MAX_NESTING_DEPTH = 500
_MAX_KEY_LENGTH = 10_000

_CHARACTER_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_LONG_KEY_PATTERN = rf'("{_CHARACTER_PATTERN}{{0,{_MAX_KEY_LENGTH}}}+)(?:{_CHARACTER_PATTERN}++(?="\s*:))?({_CHARACTER_PATTERN}*+"?)'
_BRACKET_TOKEN_PATTERN = rf'[\[\]{{}}]|(?:{_STRING_PATTERN}|[^\[\]{{}}"]++)++'
_UNQUOTED_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"\d-]++)*+)([\d-][\d.eE+-]*+)'


def with_parsed_document(
    df: DataFrame, text: str = "payload", retry: bool = True
) -> DataFrame:
    """Parse ``text`` into ``DOCUMENT_COLUMN``; null unless it is exactly one standard JSON value.

    The default parser limits nesting depth and the length of numbers, keys and strings. Rejected
    text is parsed again without limits; callers with their own fallback can disable ``retry``.

    For duplicate object keys, the last value is kept. Spark supports this only through a session
    config, which is enabled here and remains enabled afterwards.
    """
    df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    return df.withColumn(DOCUMENT_COLUMN, _parse_document(text, retry))


def apply_to_exact_document(text: str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the text parsed without limits (slow), with numbers as verbatim strings."""
    return _evaluate_once(_parse_without_limits(text, True), func)


def extract(document: Column | str, path: str, data_type: str) -> Column:
    """Extract the value at a dotted, case-sensitive path.

    Parts that can't be cast to ``data_type`` are null.
    """
    return F.try_variant_get(document, f"$[0].{path}", data_type)


def has_object_at(document: Column | str, path: str) -> Column:
    """Check whether the value at the path is a JSON object."""
    return F.isnotnull(extract(document, path, ANY_OBJECT))


def extract_records(
    document: Column | str, path: str, record_type: str, lone_record: bool
) -> Column:
    """Return the array at the path, or null. With ``lone_record``, wrap an object in an array."""
    records = extract(document, path, f"array<{record_type}>")
    if not lone_record:
        return records
    singleton_array = F.array(extract(document, path, record_type))
    return F.when(has_object_at(document, path), singleton_array).otherwise(records)


def may_lose_characters(text: str = "payload") -> Column:
    """Check whether the text may contain an escaped lone surrogate, which is parsed as ``?``."""
    return F.col(text).contains(r"\ud") | F.col(text).contains(r"\uD")


def may_lose_digits(text: str = "payload") -> Column:
    """Check for numbers the parser may round: those with an exponent or too many digits."""
    return F.col(text).rlike(r"\d(?:[eE][+-]?\d|[\d.]{38})")


def with_lossless_column(
    df: DataFrame,
    name: str,
    native_expr: Column,
    may_be_lossy: Column,
    fallback_func: Callable[..., object],
    *fallback_args: Column,
) -> DataFrame:
    """Replace ``payload`` with a column derived from it without parser limits or rounding.

    Uses ``native_expr``, an expression over ``DOCUMENT_COLUMN``, unless the parser rejects the
    payload or ``may_be_lossy`` is true. Only those payloads leave the JVM: they are passed to
    ``fallback_func`` as bytes, followed by ``fallback_args``. Requires one scan and no shuffle.
    """
    needs_fallback = F.isnull(DOCUMENT_COLUMN) | may_be_lossy
    fallback_payload = F.when(needs_fallback, F.col("payload").cast("binary")).alias(
        "_hard"
    )
    # A generator is evaluated before the Python UDF, so that step buffers only fallback payloads.
    branches = F.inline(
        F.array(
            F.struct(F.when(~needs_fallback, native_expr).alias(name), fallback_payload)
        )
    )
    split_df = with_parsed_document(df, retry=False).select(
        *df.drop("payload").columns, branches
    )
    data_type = split_df.schema.toNullable()[name].dataType
    arrow_type = to_arrow_type(data_type)

    @F.arrow_udf(data_type)
    def fallback_udf(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return pa.array(
            [None if None in row else fallback_func(*row) for row in rows], arrow_type
        )

    # Mark as nondeterministic so Spark evaluates the UDF once, however often it is referenced.
    fallback_expr = fallback_udf.asNondeterministic()("_hard", *fallback_args)
    return split_df.withColumn(name, F.coalesce(name, fallback_expr)).drop("_hard")


@built_once
def _parse_document(text: str, retry: bool, /) -> Column:
    parsed = _parse_with_checksum(F.col(text), F.xxhash64(text), F.try_parse_json)
    return F.coalesce(parsed, _parse_without_limits(text, False)) if retry else parsed


def _parse_with_checksum(
    text: Column, checksum: Column, parse: Callable[[Column], Column]
) -> Column:
    """Parse JSON text, rejecting trailing content.

    Spark's parsers ignore anything after the first value. The text is therefore parsed as
    ``[text, checksum]`` and accepted only if the second element is the checksum, which rules out
    trailing content in the same pass.
    """
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    verified = F.filter(
        F.array(parse(wrapped)),
        lambda parsed: F.try_variant_get(parsed, "$[1]", "bigint") == checksum,
    )
    return F.get(verified, 0)


@built_once
def _parse_without_limits(text: str, quote_numbers: bool, /) -> Column:
    """Parse JSON text with the parser's limits disabled.

    Skipping a value validates it at any depth. Building a variant is recursive, so deeply nested
    containers are pruned first.
    """

    def parse_variant(wrapped: Column) -> Column:
        return F.from_json(wrapped, "variant", _STRICT_UNLIMITED_JSON_OPTIONS)

    def validate_and_parse(json: Column) -> Column:
        probe = F.concat(F.lit('{"skipped":'), json, F.lit(',"is_sound":true}'))
        is_valid = F.from_json(
            probe, "is_sound boolean", _STRICT_UNLIMITED_JSON_OPTIONS
        )["is_sound"]
        if quote_numbers:
            json = F.regexp_replace(json, _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
        pruned = _evaluate_once(
            F.regexp_extract_all(json, F.lit(_BRACKET_TOKEN_PATTERN), 0),
            _prune_deep_containers,
        )
        return F.when(
            is_valid, _parse_with_checksum(pruned, F.xxhash64(text), parse_variant)
        )

    return _evaluate_once(
        F.regexp_replace(text, _LONG_KEY_PATTERN, "$1$2"), validate_and_parse
    )


def _prune_deep_containers(tokens: Column) -> Column:
    """Join the tokens into JSON text, emptying the containers at ``_MAX_NESTING_DEPTH``."""

    def make_state(depth: Column, index: Column, boundaries: Column) -> Column:
        return F.struct(
            depth.alias("depth"), index.alias("place"), boundaries.alias("edges")
        )

    def get_depth_delta(token: Column) -> Column:
        return (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )

    def update_state(acc: Column, delta: Column) -> Column:
        crosses_limit = 2 * acc["depth"] + delta == 2 * _MAX_NESTING_DEPTH - 1
        boundary = F.array(acc["place"] + F.greatest(delta, F.lit(0)))
        boundaries = F.when(crosses_limit, F.concat(acc["edges"], boundary)).otherwise(
            acc["edges"]
        )
        return make_state(acc["depth"] + delta, acc["place"] + 1, boundaries)

    def join_retained_tokens(acc: Column) -> Column:
        def is_retained(_: Column, index: Column) -> Column:
            return (
                F.size(F.filter(acc["edges"], lambda boundary: boundary <= index)) % 2
                == 0
            )

        return F.array_join(F.filter(tokens, is_retained), "")

    initial = make_state(F.lit(0), F.lit(0), F.array().cast("array<int>"))
    return F.aggregate(
        F.transform(tokens, get_depth_delta),
        initial,
        update_state,
        join_retained_tokens,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once and only if this branch is taken."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)
