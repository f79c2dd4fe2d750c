"""Declarative data quality assertions on named tables, with violating rows and failure counts.

A predicate that evaluates to null is never a violation; only ``NotNull`` and ``Grain`` consider nulls.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from gridpanel.operators.labels import (
    LABEL_CODE_COLUMN,
    get_frequent_values,
    dictionary_encode_labels,
)
from gridpanel.session import map_concurrently

type Tables = Mapping[str, DataFrame]


class ColumnRef(NamedTuple):
    """A reference to a column in another table."""

    table: str
    column: str

    def values(self, tables: Tables, alias: str) -> DataFrame:
        return tables[self.table].select(col(self.column).alias(alias)).distinct()


class FailureCountSpec(NamedTuple):
    """Describes how to count an assertion's failures without listing them.

    Rows matching the ``suspect`` predicate are grouped by the ``by`` columns. A group with at least
    ``min_rows`` matches counts as one failure, or one per row if ``per_row`` is set. Groups whose
    value is in ``excused_by`` are exempt.
    """

    suspect: str
    by: tuple[str, ...] = ()
    min_rows: int = 1
    per_row: bool = False
    excused_by: ColumnRef | tuple | None = None


@dataclass(frozen=True)
class NotNull:
    """Asserts that the column contains no nulls."""

    model: str
    column: str
    rule: ClassVar[str] = "not_null"

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.model].filter(col(self.column).isNull())

    def tally(self) -> FailureCountSpec:
        return FailureCountSpec(f"`{self.column}` is null", per_row=True)


@dataclass(frozen=True)
class Unique:
    """Asserts that the column contains no duplicate non-null values."""

    model: str
    column: str
    rule: ClassVar[str] = "unique"

    def violations(self, tables: Tables) -> DataFrame:
        counts = _count_rows_by_key(
            tables[self.model].dropna(subset=self.column), [self.column]
        )
        return counts.filter("row_count > 1")

    def tally(self) -> FailureCountSpec:
        return FailureCountSpec(
            f"`{self.column}` is not null", (self.column,), min_rows=2
        )


@dataclass(frozen=True)
class Grain:
    """Asserts that the key uniquely identifies each row."""

    model: str
    key: tuple[str, ...]
    column: ClassVar[None] = None
    rule: ClassVar[str] = "grain"

    def violations(self, tables: Tables) -> DataFrame:
        return _count_rows_by_key(tables[self.model], self.key).filter("row_count > 1")

    def tally(self) -> FailureCountSpec:
        return FailureCountSpec("true", self.key, min_rows=2)


@dataclass(frozen=True)
class AcceptedValues:
    """Asserts that every value is in a list or lookup table. Each distinct invalid value fails once."""

    model: str
    column: str
    accepted: ColumnRef | tuple
    rule: ClassVar[str] = "accepted_values"

    def violations(self, tables: Tables) -> DataFrame:
        counts = _count_rows_by_key(tables[self.model], [self.column])
        joined, is_accepted = _build_membership_check(
            counts, self.column, self.accepted, tables, "accepted"
        )
        return joined.filter(col(self.column).isNotNull() & ~is_accepted).drop(
            "accepted"
        )

    def tally(self) -> FailureCountSpec:
        return FailureCountSpec(
            f"`{self.column}` is not null", (self.column,), excused_by=self.accepted
        )


@dataclass(frozen=True)
class Relationship:
    """Asserts referential integrity with the parent table. Each orphan row is one failure."""

    model: str
    column: str
    parent: ColumnRef
    rule: ClassVar[str] = "relationships"

    def violations(self, tables: Tables) -> DataFrame:
        children = tables[self.model].dropna(subset=self.column)
        return children.join(
            self.parent.values(tables, self.column), self.column, "left_anti"
        )

    def tally(self) -> FailureCountSpec:
        predicate = f"`{self.column}` is not null"
        return FailureCountSpec(
            predicate, (self.column,), per_row=True, excused_by=self.parent
        )


@dataclass(frozen=True)
class RowRule:
    """Asserts that no row matches the SQL predicate ``broken``."""

    model: str
    broken: str
    rule: str = "business_rules"
    column: ClassVar[None] = None

    def violations(self, tables: Tables) -> DataFrame:
        return tables[self.model].filter(self.broken)

    def tally(self) -> FailureCountSpec:
        return FailureCountSpec(self.broken, per_row=True)


@dataclass(frozen=True)
class QueryRule:
    """Asserts that the ``violations`` query, which may read several tables, returns no rows.

    If listing violations is expensive, ``count`` can return a ``failures`` column that sums to their count.
    """

    model: str
    violations: Callable[[Tables], DataFrame]
    count: Callable[[Tables], DataFrame] | None = None
    rule: str = "business_rules"
    column: ClassVar[None] = None

    def failures(self, tables: Tables) -> DataFrame:
        if self.count is not None:
            return self.count(tables)
        return self.violations(tables).select(lit(1).alias("failures"))


type Assertion = NotNull | Unique | Grain | AcceptedValues | Relationship | RowRule | QueryRule


class AssertionResult(NamedTuple):
    """The outcome of one assertion."""

    model: str
    rule: str
    column_name: str | None
    failures: int
    passed: bool


RESULT_SCHEMA = (
    "model string, rule string, column_name string, failures bigint, passed boolean"
)


def run_assertions(
    tables: Tables, assertions: Sequence[Assertion]
) -> list[AssertionResult]:
    """Count the failures of every assertion. Each model is scanned once, in a separate job.

    The exception is the trailing string column of a key with three or more columns, which is read
    beforehand to find its frequent values.
    """
    if not assertions:
        return []
    jobs = defaultdict(list)
    for assertion in assertions:
        jobs[assertion if isinstance(assertion, QueryRule) else assertion.model].append(
            assertion
        )

    def run_job(job_assertions: list[Assertion]) -> list[AssertionResult]:
        is_query = isinstance(job_assertions[0], QueryRule)
        failures = (
            job_assertions[0].failures(tables)
            if is_query
            else _count_model_failures(tables, job_assertions)
        )
        (totals,) = failures.selectExpr(
            *(f"zeroifnull(sum({c}))" for c in failures.columns)
        ).collect()
        return [
            AssertionResult(a.model, a.rule, a.column, n, n == 0)
            for a, n in zip(job_assertions, totals, strict=True)
        ]

    spark = tables[assertions[0].model].sparkSession
    return list(
        chain.from_iterable(map_concurrently(spark, run_job, jobs.values(), at_once=16))
    )


def null_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in ``columns``, tagged with ``column_name``, in a single scan."""
    name_exprs = ", ".join(f"if(`{name}` is null, '{name}', null)" for name in columns)
    rows_with_nulls = df.filter(" or ".join(f"`{name}` is null" for name in columns))
    return rows_with_nulls.selectExpr(
        f"explode(array_compact(array({name_exprs}))) as column_name", "*"
    )


def _count_model_failures(tables: Tables, assertions: Sequence[Assertion]) -> DataFrame:
    """Return a failure count column for each assertion on a model, using one grouping set per key."""
    model = assertions[0].model
    specs = {
        f"failures_{i}": assertion.tally() for i, assertion in enumerate(assertions)
    }
    keys = sorted({spec.by for spec in specs.values() if spec.by}, key=len) or [()]
    columns = list(dict.fromkeys(column for key in keys for column in key))

    flags = [f"({spec.suspect}) as {name}" for name, spec in specs.items()]
    flagged = tables[model].selectExpr(*(f"`{column}`" for column in columns), *flags)
    counters = {name: {name: name} for name in specs}
    label_column = keys[-1][-1] if len(keys[-1]) > 2 else None
    if (label_column, "string") in flagged.dtypes and (label_column,) not in keys:
        top_values = get_frequent_values(flagged, label_column)
        flagged = dictionary_encode_labels(flagged, label_column, top_values)
        codes = range(len(top_values) + 1)
        for name in (name for name, spec in specs.items() if label_column in spec.by):
            counters[name] = {
                f"{name}_{code}": f"{name} and {LABEL_CODE_COLUMN} = {code}"
                for code in codes
            }
    count_exprs = [
        expr(f"count_if({condition}) as {counter}")
        for conditions in counters.values()
        for counter, condition in conditions.items()
    ]
    if columns:
        groups = flagged.groupingSets(keys, *columns).agg(
            F.grouping_id().alias("level"), *count_exprs
        )
    else:
        groups = flagged.agg(lit(0).alias("level"), *count_exprs)

    def build_failure_expr(name: str, spec: FailureCountSpec) -> str:
        # Every grouping set covers all rows, so rules without a key reuse the coarsest one.
        key = spec.by or keys[0]
        grouping_id = sum(
            1 << bit
            for bit, column in enumerate(reversed(columns))
            if column not in key
        )
        terms = (
            f"if({counter} >= {spec.min_rows}, {counter if spec.per_row else '1L'}, 0L)"
            for counter in counters[name]
        )
        return f"if(level = {grouping_id}, {' + '.join(terms)}, 0L)"

    failures = groups.withColumns(
        {name: expr(build_failure_expr(name, specs[name])) for name in specs}
    )
    failures = failures.filter(" or ".join(f"{name} > 0" for name in specs))
    for name, spec in specs.items():
        if spec.excused_by is not None:
            failures, is_allowed = _build_membership_check(
                failures, spec.by[0], spec.excused_by, tables, f"{name}_found"
            )
            failures = failures.withColumn(
                name, when(is_allowed, 0).otherwise(col(name))
            )
    return failures.select(*specs)


def _count_rows_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.groupBy(*key).agg(F.count("*").alias("row_count"))


def _build_membership_check(
    df: DataFrame, column: str, allowed: ColumnRef | tuple, tables: Tables, alias: str
) -> tuple[DataFrame, Column]:
    """Return ``df``, joined to the lookup table if needed, and a predicate for ``column`` in ``allowed``."""
    if not isinstance(allowed, ColumnRef):
        return df, col(column).isin(*allowed)
    joined = df.join(allowed.values(tables, alias), col(column) == col(alias), "left")
    return joined, col(alias).isNotNull()
