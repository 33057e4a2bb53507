"""Data quality checks, evaluated in a single pass over each table.

Every check is a filtered row count grouped by optional detail columns: null rows ungrouped,
unknown labels by label, or all rows by key. A table's checks therefore share one scan and one
aggregation, which has a counter per check and is combined map-side before the shuffle.

A table may have a ``may_repeat`` column. Rows where it is false are known to be unique on every
checked column combination, and are not shuffled to verify that.

Several models may share a DataFrame, with a boolean column named after each model flagging its
rows. All their checks then run in the same pass.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfhourly.operators.flatten import MAY_REPEAT
from halfhourly.operators.frames import literal_table, union_all
from halfhourly.session import run_concurrently
from halfhourly.storage.scratch import checkpointed

PASS = "pass"
WARN = "warn"
ERROR = "error"

_LABEL_SCHEMA = "model string, check_name string, column_name string, severity string"


@dataclass(frozen=True)
class Check(ABC):
    """An assertion about a column of a model."""

    model: str
    column: str
    _: KW_ONLY
    severity: str = ERROR

    name: ClassVar[str]
    # SQL for the failure count, in terms of n_rows, n_groups and n_repeated (multi-row groups).
    failures: ClassVar[str] = "n_rows"

    def __post_init__(self):
        if self.severity not in (WARN, ERROR):
            raise ValueError(
                f"severity must be {WARN!r} or {ERROR!r}, not {self.severity!r}"
            )

    @property
    def identity(self) -> tuple[str, str, str]:
        return self.model, self.name, self.column

    @abstractmethod
    def counted(self) -> Column:
        """Return the predicate that selects the rows to count."""

    def details(self) -> dict[str, Column]:
        """Return the named expressions to group the counted rows by."""
        return {}


@dataclass(frozen=True)
class NotNull(Check):
    """Check that the column has no nulls."""

    name = "not_null"

    def counted(self) -> Column:
        return F.expr(f"{self.column} IS NULL")


@dataclass(frozen=True)
class AtLeastOne(Check):
    """Check for at least one non-null value, so that an empty model can't pass trivially."""

    name = "at_least_one"
    failures = "IF(n_rows = 0, 1, 0)"

    def counted(self) -> Column:
        return F.isnotnull(self.column)


@dataclass(frozen=True)
class AcceptedRange(Check):
    """Check that non-null values are within an inclusive range."""

    low: int
    high: int
    name = "accepted_range"

    def counted(self) -> Column:
        return F.expr(f"{self.column} NOT BETWEEN {self.low} AND {self.high}")

    def details(self) -> dict[str, Column]:
        return {"is_below": F.expr(f"{self.column} < {self.low}")}


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Check that non-null values are in ``values``. Each distinct invalid value is one failure."""

    values: tuple
    name = "accepted_values"
    failures = "n_groups"

    def counted(self) -> Column:
        return ~F.col(self.column).isin(*self.values)

    def details(self) -> dict[str, Column]:
        return {"bad_value": F.col(self.column).cast("string")}


@dataclass(frozen=True)
class Unique(Check):
    """Check that non-null values are unique."""

    name = "unique"
    failures = "n_repeated"

    def counted(self) -> Column:
        return F.isnotnull(self.column)

    def details(self) -> dict[str, Column]:
        return {self.column: F.col(self.column)}


@dataclass(frozen=True)
class UniqueCombination(Check):
    """Check that ``columns`` form a unique key, treating nulls as equal. ``column`` labels it."""

    columns: tuple[str, ...]
    name = "unique_combination"
    failures = "n_repeated"

    def counted(self) -> Column:
        return F.col(MAY_REPEAT)

    def details(self) -> dict[str, Column]:
        return {column: F.expr(column) for column in self.columns}


def compute_findings(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return ``n_rows`` per check and combination of detail values, for inspection."""
    counts_df = _count_groups(tables, checks)
    return counts_df.join(
        F.broadcast(_build_check_metadata(tables, checks)), "check_no"
    ).drop("check_no")


def evaluate(
    tables: Mapping[str, DataFrame],
    checks: Sequence[Check],
    warn_limit: int | None = None,
) -> DataFrame:
    """Return one row per check with its ``failures`` and ``status``, even if its table is empty.

    ``n_rows`` is the number of rows the check counted, and ``n_below`` is how many of those fall
    below the accepted range. A warning with more than ``warn_limit`` failures becomes an error.
    """
    counts_df = _count_groups(tables, checks)
    # Add a zero count for every check, so that checks with no matching rows are still reported.
    metadata_df = _build_check_metadata(tables, checks)
    zero_counts_df = metadata_df.selectExpr(
        "check_no", "0L AS n_rows", "false AS is_below"
    )
    totals_df = (
        union_all([counts_df, zero_counts_df])
        .groupBy("check_no")
        .agg(
            F.expr("count_if(n_rows > 0) AS n_groups"),
            F.expr("count_if(n_rows > 1) AS n_repeated"),
            F.expr("sum(IF(is_below, n_rows, 0)) AS n_below"),
            F.expr("sum(n_rows) AS n_rows"),
        )
    )
    failure_exprs = {check.name: check.failures for check in checks}
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {expr}" for name, expr in failure_exprs.items()
    )
    status = F.when(F.col("failures") == 0, PASS)
    if warn_limit is not None:
        status = status.when(F.col("failures") > warn_limit, ERROR)
    return (
        totals_df.join(F.broadcast(metadata_df), "check_no")
        .withColumn("failures", F.expr(f"bigint(CASE check_name {when_clauses} END)"))
        .withColumn("status", status.otherwise(F.col("severity")))
        .drop("check_no", "n_groups", "n_repeated")
    )


def get_failing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the full rows of one model that fail its checks, once per failed check.

    The leading columns are ``model``, ``check_name``, ``column_name`` and ``severity``. Every row
    with a duplicate key is returned, while ``AtLeastOne`` failures produce no rows. Row-level
    checks share one scan and need no shuffle.
    """
    columns = df.drop(MAY_REPEAT).columns
    if MAY_REPEAT not in df.columns:
        df = df.withColumn(MAY_REPEAT, F.lit(True))

    def build_label(check: Check) -> Column:
        return F.struct(*map(F.lit, (*check.identity, check.severity))).cast(
            f"struct<{_LABEL_SCHEMA}>"
        )

    def find_duplicates(check: Check) -> DataFrame:
        candidates_df = df.where(check.counted())
        candidates_df = candidates_df.withColumn(
            "_key", F.struct(*check.details().values())
        )
        duplicate_keys_df = candidates_df.groupBy("_key").count().where("count > 1")
        duplicates_df = candidates_df.join(duplicate_keys_df, "_key", "semi")
        return duplicates_df.select(F.inline(F.array(build_label(check))), *columns)

    row_checks = [
        c for c in checks if isinstance(c, NotNull | AcceptedRange | AcceptedValues)
    ]
    violations = F.array(
        *(F.when(check.counted(), build_label(check)) for check in row_checks)
    )
    failing_df = df.where(
        reduce(or_, (check.counted() for check in row_checks), F.lit(False))
    )
    labels = F.inline(
        F.array_compact(violations.cast(f"array<struct<{_LABEL_SCHEMA}>>"))
    )
    unique_checks = (c for c in checks if isinstance(c, Unique | UniqueCombination))
    return union_all(
        [failing_df.select(labels, *columns), *map(find_duplicates, unique_checks)]
    )


def _build_check_metadata(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    return literal_table(
        tables[checks[0].model].sparkSession,
        [
            (check_no, *check.identity, check.severity)
            for check_no, check in enumerate(checks)
        ],
        f"check_no int, {_LABEL_SCHEMA}",
    )


def _count_groups(
    tables: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    checks_by_table: dict[DataFrame, dict[int, Check]] = {}
    for check_no, check in enumerate(checks):
        checks_by_table.setdefault(tables[check.model], {})[check_no] = check

    # Run each table as a separate job, so that planning one overlaps with scanning another.
    def compute_counts(df: DataFrame) -> DataFrame:
        counts_df = _count_by_details(df, checks_by_table[df])
        grouped = counts_df.groupBy(counts_df.drop("n_rows").columns)
        return checkpointed(grouped.agg(F.sum("n_rows").alias("n_rows")))

    return union_all(run_concurrently(compute_counts, checks_by_table))


def _count_by_details(df: DataFrame, checks: Mapping[int, Check]) -> DataFrame:
    """Group by all checks' detail columns at once, so that valid rows collapse into one group."""
    if MAY_REPEAT not in df.columns:
        df = df.withColumn(MAY_REPEAT, F.lit(True))
    columns = df.columns
    predicates = []
    group_cols = []
    when_clauses = {}
    for check_no, check in checks.items():
        is_shared = check.model in columns
        predicates.append(
            F.col(check.model) & check.counted() if is_shared else check.counted()
        )
        for name, value in check.details().items():
            group_cols.append(F.when(predicates[-1], value).alias(f"{name}_{check_no}"))
            when_clauses.setdefault(name, []).append(
                f"WHEN {check_no} THEN {name}_{check_no}"
            )
    counters = F.array(*map(F.count_if, predicates))
    check_numbers = ", ".join(map(str, checks))
    return (
        df.groupBy(*group_cols)
        .agg(
            F.map_from_arrays(F.expr(f"array({check_numbers})"), counters).alias(
                "counts"
            )
        )
        .selectExpr("*", "explode(counts) AS (check_no, n_rows)")
        .where("n_rows > 0")
        .selectExpr(
            "check_no",
            "n_rows",
            *(
                f"CASE check_no {' '.join(clauses)} END AS {name}"
                for name, clauses in when_clauses.items()
            ),
        )
    )
