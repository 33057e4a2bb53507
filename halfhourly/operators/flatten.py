"""Flatten nested JSON arrays into typed rows, in one pass and without a shuffle."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import starmap
from operator import getitem, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfhourly.functions import values
from halfhourly.functions.documents import (
    DOCUMENT_COLUMN,
    extract_records,
    apply_to_exact_document,
    with_parsed_document,
)
from halfhourly.session import built_once

KeyParts = Callable[[Mapping[str, Column]], list[Column]]

MAY_REPEAT = "may_repeat"
LAYOUT = "layout"

# With more conversions than this, Spark generates a method too long for the JVM to compile.
_MAX_GENERATED_CONVERSIONS = 6


@dataclass(frozen=True)
class FieldType:
    """Defines how a JSON leaf is extracted and, unless it is plain text, converted.

    ``is_doubtful`` flags the rare values that must be re-read from the original payload text.
    """

    leaf_type: str
    read: Callable[[Column], Column] | None = None
    is_doubtful: Callable[[Column], Column] | None = None


TEXT = FieldType("string", is_doubtful=values.may_have_been_a_number)
INSTANT = FieldType("string", values.read_instant)
PORTAL_DATE = FieldType("string", values.read_portal_date)
NUMBER = FieldType("string", values.read_number, values.may_have_lost_digits)
INTEGER = FieldType("variant", values.read_integer)


@dataclass(frozen=True)
class Field:
    """An output column and its dotted, case-sensitive source key."""

    column: str
    key: str
    kind: FieldType

    @property
    def leaf(self) -> str:
        return ".".join(["_record", *(f"`{part}`" for part in self.key.split("."))])

    def leaf_of(self, record: Column) -> Column:
        return reduce(getitem, self.key.split("."), record)

    def value_of(self, record: Column) -> Column:
        leaf = self.leaf_of(record)
        return self.kind.read(leaf) if self.kind.read else leaf

    @property
    def offence(self) -> str:
        """Name of the temporary column that holds this field's raw text if parsing fails."""
        return f"_unreadable_{self.column}"


@dataclass(frozen=True)
class Records:
    """Layout of a JSON array: its key in the parent, element fields and optional nested array.

    ``lone_record`` accepts a single object in place of the outermost array.
    """

    at: str
    fields: tuple[Field, ...]
    nested: "Records | None" = None
    lone_record: bool = False

    @property
    def levels(self) -> list["Records"]:
        return [self, *(self.nested.levels if self.nested else [])]

    @property
    def converted(self) -> list[Field]:
        return [field for field in self.fields if field.kind.read]

    @property
    def element_type(self) -> str:
        """The declared schema of one element. Undeclared keys are never converted."""
        field_types = {field.key: field.kind.leaf_type for field in self.fields}
        if self.nested:
            field_types[self.nested.at] = f"array<{self.nested.element_type}>"
        return _struct_type(field_types)

    @property
    @built_once
    def conversion(self) -> Column:
        """A Spark generator that emits the converted fields as one row.

        In a plain projection, every conversion would be inlined into downstream filters and
        re-evaluated for each row of a nested array. A generator evaluates it exactly once.
        """
        row = F.struct(
            *(f.kind.read(F.expr(f.leaf)).alias(f.column) for f in self.converted)
        )
        if len(self.converted) > _MAX_GENERATED_CONVERSIONS:
            return F.inline(F.transform(F.array(F.lit(None)), lambda _: row))
        return F.inline(F.array(row))

    @property
    @built_once
    def exact_elements(self) -> Column:
        """The parsed ``_elements``, falling back to an exact parse if null or possibly lossy."""
        parsed = F.col("_elements")
        exact = apply_to_exact_document("payload", self.elements_in)
        return F.when(parsed.isNull() | self._any_doubtful(parsed), exact).otherwise(
            parsed
        )

    def merged(self, other: "Records") -> "Records":
        """Merge two layouts of the same arrays into one with the union of their fields."""
        if (self.at, self.lone_record) != (other.at, other.lone_record):
            raise ValueError(f"{self.at!r} and {other.at!r} are not the same array")
        inner = [layout.nested for layout in (self, other) if layout.nested]
        fields = tuple(dict.fromkeys(self.fields + other.fields))
        return replace(
            self, fields=fields, nested=reduce(Records.merged, inner) if inner else None
        )

    def elements_in(self, document: Column | str) -> Column:
        return extract_records(document, self.at, self.element_type, self.lone_record)

    @built_once
    def key_hashes(self, key_parts: KeyParts, /) -> Column:
        """Hash this level's key columns for each element of ``_elements``."""

        def hash_key(record: Column) -> Column:
            return F.xxhash64(
                *key_parts({f.column: f.value_of(record) for f in self.fields})
            )

        return F.transform("_elements", hash_key)

    def _any_doubtful(self, elements: Column) -> Column:
        def needs_exact_parse(record: Column) -> Column:
            fields = [field for field in self.fields if field.kind.is_doubtful]
            conditions = [
                field.kind.is_doubtful(field.leaf_of(record)) for field in fields
            ]
            if self.nested:
                conditions.append(self.nested._any_doubtful(record[self.nested.at]))
            return reduce(or_, conditions, F.lit(False))

        return F.exists(elements, needs_exact_parse)


def flatten(
    snapshots: DataFrame,
    layout: Records,
    keep: Sequence[str],
    key_parts: KeyParts | None = None,
) -> DataFrame:
    """Return one row per innermost element of each ``payload``, including all parent fields.

    Missing and null values become null. ``rejected`` flags rows with a value that is present but
    can't be parsed, and ``unreadable`` then holds a JSON object of those keys and their raw text.
    A payload that isn't valid JSON, or lacks the array, produces no rows.

    If ``keep`` includes ``MAY_REPEAT``, the flag is also set on rows whose key may be duplicated
    within their snapshot. ``key_parts`` selects the key columns from each level's values.
    """
    df = _explode_levels(snapshots, layout, key_parts if MAY_REPEAT in keep else None)
    field_cols = (field.column for level in layout.levels for field in level.fields)
    return df.selectExpr(*keep, *field_cols, *_rejection_sql(layout))


def flatten_together(
    snapshots: DataFrame,
    layouts: Mapping[str, Records],
    keep: Sequence[str],
    key_parts: KeyParts | None = None,
) -> DataFrame:
    """Flatten several layouts of the same arrays into shared rows, parsing each payload once.

    Rows have the fields of all layouts, plus a boolean column named after each layout that flags
    its valid rows. A shallower layout uses the first row under each of its elements, which exists
    even if the nested array is empty. A parse error invalidates a row only for the layouts that
    include that field. ``MAY_REPEAT`` works as in ``flatten``, with one key for all layouts.
    """
    merged = reduce(Records.merged, layouts.values())
    shared_depth = min(len(layout.levels) for layout in layouts.values())

    def build_flag_sql(layout: Records) -> str:
        return f"NOT ({_has_parse_error_sql(layout)}) AND {_matches_layout_sql(layout, merged, shared_depth)}"

    df = _explode_levels(
        snapshots, merged, key_parts if MAY_REPEAT in keep else None, shared_depth
    )
    return df.selectExpr(
        *keep,
        *(field.column for level in merged.levels for field in level.fields),
        *(f"{build_flag_sql(layout)} AS {name}" for name, layout in layouts.items()),
    )


def flatten_stacked(
    snapshots: DataFrame,
    layouts: Mapping[str, Records],
    keep: Sequence[str],
    key_parts: KeyParts | None = None,
) -> DataFrame:
    """Union the ``flatten`` output of several layouts of the same arrays, parsing only once.

    ``LAYOUT`` names each row's layout. Only that layout's fields determine ``rejected``, and the
    other fields should be ignored. ``MAY_REPEAT`` works as in ``flatten_together``.
    """
    merged = reduce(Records.merged, layouts.values())
    shared_depth = min(len(layout.levels) for layout in layouts.values())

    def build_tag_sql(name: str, layout: Records) -> str:
        layout_sql = f"IF({_matches_layout_sql(layout, merged, shared_depth)}, '{name}', NULL) AS {LAYOUT}"
        return f"struct({', '.join([layout_sql, *_rejection_sql(layout)])})"

    df = _explode_levels(
        snapshots, merged, key_parts if MAY_REPEAT in keep else None, shared_depth
    )
    field_cols = (field.column for level in merged.levels for field in level.fields)
    tags_sql = f"inline(array({', '.join(starmap(build_tag_sql, layouts.items()))}))"
    return df.selectExpr(*keep, *field_cols, tags_sql).where(F.isnotnull(LAYOUT))


def _explode_levels(
    snapshots: DataFrame,
    layout: Records,
    key_parts: KeyParts | None,
    required_depth: int | None = None,
) -> DataFrame:
    """Explode each level in turn, using ``posexplode_outer`` after ``required_depth`` levels."""
    df = with_parsed_document(snapshots, retry=False)
    df = df.withColumn("_elements", layout.elements_in(DOCUMENT_COLUMN))
    elements = layout.exact_elements
    for depth, level in enumerate(layout.levels):
        pos_col = (
            f"_place{depth}" if required_depth and depth >= required_depth else None
        )
        if key_parts:
            df = _explode_flagging_duplicates(
                df, elements, level.key_hashes(key_parts), pos_col
            )
        else:
            df = _explode(df, elements, "_record", pos_col)
        df = _read_fields(df, level)
        if level.nested:
            elements = F.expr(f"_record.{level.nested.at}")
    return df


def _matches_layout_sql(layout: Records, merged: Records, shared_depth: int) -> str:
    """Return a SQL predicate for whether a row of the merged layout belongs to ``layout``."""
    conditions = (
        (
            f"_place{depth} IS NOT NULL"
            if depth < len(layout.levels)
            else f"nvl(_place{depth}, 0) = 0"
        )
        for depth in range(shared_depth, len(merged.levels))
    )
    return " AND ".join(conditions) or "true"


def _rejection_sql(layout: Records) -> tuple[str, str]:
    """Return SQL for the ``rejected`` and ``unreadable`` columns."""
    converted = (field for level in layout.levels for field in level.converted)
    error_fields = ", ".join(f"{field.offence} AS `{field.key}`" for field in converted)
    rejected = _has_parse_error_sql(layout)
    unreadable = f"IF({rejected}, to_json(struct({error_fields})), NULL)"
    return f"{rejected} AS rejected", f"{unreadable} AS unreadable"


def _has_parse_error_sql(layout: Records) -> str:
    converted = (field for level in layout.levels for field in level.converted)
    return " OR ".join(f"{field.offence} IS NOT NULL" for field in converted) or "false"


def _explode(
    df: DataFrame, elements: Column, output_col: str, pos_col: str | None
) -> DataFrame:
    if not pos_col:
        return df.withColumn(output_col, F.explode(elements))
    exploded_df = df.select(
        "*", F.posexplode_outer(elements).alias(pos_col, "_element")
    )
    return exploded_df.drop(output_col).withColumnRenamed("_element", output_col)


def _explode_flagging_duplicates(
    df: DataFrame, elements: Column, key_hashes: Column, pos_col: str | None
) -> DataFrame:
    """Explode into ``_record``, setting ``MAY_REPEAT`` for keys duplicated within their array."""
    duplicate_keys_sql = """transform(
        array(sort_array(_keys)), keys -> filter(keys, (key, at) -> key = get(keys, at + 1))
    )[0]"""
    keyed_df = df.withColumn("_elements", elements).withColumn("_keys", key_hashes)
    keyed_df = keyed_df.withColumn("_twins", F.expr(duplicate_keys_sql))
    exploded_df = _explode(
        keyed_df, F.arrays_zip("_elements", "_keys"), "_keyed", pos_col
    )
    may_repeat = F.expr(
        f"{MAY_REPEAT} OR nvl(array_contains(_twins, _keyed._keys), false)"
    )
    return exploded_df.withColumns(
        {"_record": F.col("_keyed._elements"), MAY_REPEAT: may_repeat}
    )


def _read_fields(df: DataFrame, level: Records) -> DataFrame:
    if level.converted:
        df = df.select("*", level.conversion)
    return df.selectExpr(
        "*",
        *(
            f"{field.leaf} AS {field.column}"
            for field in level.fields
            if not field.kind.read
        ),
        *(
            f"IF({field.column} IS NULL, CAST({field.leaf} AS STRING), NULL) AS {field.offence}"
            for field in level.converted
        ),
    )


def _struct_type(field_types: dict[str, str]) -> str:
    """Build a struct type from dotted keys: ``{"a.b": "int"}`` -> ``struct<a: struct<b: int>>``."""
    top_level, nested = {}, {}
    for key, data_type in field_types.items():
        name, _, inner_key = key.partition(".")
        if inner_key:
            nested.setdefault(name, {})[inner_key] = data_type
        else:
            top_level[name] = data_type
    top_level.update({name: _struct_type(inner) for name, inner in nested.items()})
    return (
        "struct<"
        + ", ".join(f"`{name}`: {ddl}" for name, ddl in top_level.items())
        + ">"
    )
