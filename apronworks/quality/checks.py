"""Data quality checks that can be declared on a relation.

A check lists its violations with ``offenders``, and passes if there are none. When only failure
counts are needed, :func:`quality_report` is much cheaper for many checks. Nulls fail only
``NotNull`` and a ``Relationship`` with ``allow_null=False``.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from apronworks.functions.numeric import MONEY_TOTAL_TYPE
from apronworks.operators.reshape import union_all
from apronworks.sources.tables import create_literal_df

Relations = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """A data quality rule on a relation. ``subject`` is the checked column or the rule's name."""

    kind: ClassVar[str]
    subject: str

    @abstractmethod
    def suspect(self) -> Column:
        """Return a predicate that selects candidate rows, which may violate the check."""

    def evidence(self) -> Column:
        """Return the grouping key for candidate rows."""
        return col(self.subject)

    def failures(self, row_count: Column, has_parent: Column) -> Column:
        """Return the failure count for one group of candidate rows."""
        return row_count

    def offenders(self, df: DataFrame, relations: Relations | None = None) -> DataFrame:
        """Return the violations. ``relations`` provides any other relation the check references."""
        return df.filter(self.suspect())

    def _value_counts(self, df: DataFrame) -> DataFrame:
        grouped = df.filter(self.suspect()).groupBy(self.evidence().alias("value"))
        return grouped.agg(count("*").alias("n"))


@dataclass(frozen=True)
class NotNull(Check):
    """Fails once for each row in which the column is null."""

    kind = "not_null"

    def suspect(self) -> Column:
        return col(self.subject).isNull()


@dataclass(frozen=True)
class Unique(Check):
    """Fails once for each ``value`` that occurs in more than one row."""

    kind = "unique"

    def suspect(self) -> Column:
        return col(self.subject).isNotNull()

    def failures(self, row_count: Column, has_parent: Column) -> Column:
        return when(row_count > 1, 1)

    def offenders(self, df: DataFrame, relations: Relations | None = None) -> DataFrame:
        return self._value_counts(df).filter(col("n") > 1)


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Fails once for each distinct ``value`` that is not in ``values``."""

    kind = "accepted_values"
    values: Sequence

    def suspect(self) -> Column:
        return ~col(self.subject).isin(*self.values)

    def failures(self, row_count: Column, has_parent: Column) -> Column:
        return lit(1)

    def offenders(self, df: DataFrame, relations: Relations | None = None) -> DataFrame:
        return self._value_counts(df)


@dataclass(frozen=True)
class Relationship(Check):
    """Fails once for each row whose foreign key is not in column ``field`` of relation ``parent``."""

    kind = "relationship"
    parent: str
    field: str
    allow_null: bool = True

    def suspect(self) -> Column:
        return col(self.subject).isNotNull() | lit(not self.allow_null)

    def failures(self, row_count: Column, has_parent: Column) -> Column:
        return when(~has_parent, row_count)

    def offenders(self, df: DataFrame, relations: Relations | None = None) -> DataFrame:
        parent_keys_df = relations[self.parent].select(
            col(self.field).alias("_parent_key")
        )
        join_condition = col(self.subject) == col("_parent_key")
        return df.filter(self.suspect()).join(
            parent_keys_df, join_condition, "left_anti"
        )


@dataclass(frozen=True)
class Expression(Check):
    """Fails once for each row in which the SQL ``condition`` is false."""

    kind = "expression"
    condition: str

    def suspect(self) -> Column:
        return ~expr(self.condition)

    def evidence(self) -> Column:
        return lit(None)


@dataclass(frozen=True)
class Balance(Check):
    """Fails once for each row in which two SQL amounts differ. Violations include the ``difference``."""

    kind = "expression"
    left: str
    right: str

    def suspect(self) -> Column:
        return expr(self.left) != expr(self.right)

    def evidence(self) -> Column:
        return lit(None)

    def offenders(self, df: DataFrame, relations: Relations | None = None) -> DataFrame:
        difference = (expr(self.left) - expr(self.right)).cast(MONEY_TOTAL_TYPE)
        return super().offenders(df).withColumn("difference", difference)


def quality_report(
    relations: Relations, checks: Sequence[tuple[str, Check]]
) -> DataFrame:
    """Return one row per relation and check, with its ``failures`` count and whether it ``passed``.

    Each relation is scanned once, regardless of the number of checks. The scan emits the grouping
    keys of candidate rows and any referenced parent keys. One pre-aggregated shuffle then evaluates
    all checks, which avoids joins between relations and skew from very frequent values.
    """
    records_by_relation: dict[str, list[Column]] = {}

    def add_record(
        relation: str, check_id: int, condition: Column, value: Column, is_parent: bool
    ) -> None:
        record = struct(
            lit(check_id).alias("number"),
            value.cast("string").alias("value"),
            lit(is_parent).alias("is_parent"),
        )
        records_by_relation.setdefault(relation, []).append(when(condition, record))

    for check_id, (relation, check) in enumerate(checks):
        add_record(
            relation, check_id, check.suspect(), check.evidence(), is_parent=False
        )
        if isinstance(check, Relationship):
            parent_key = col(check.field)
            add_record(
                check.parent,
                check_id,
                parent_key.isNotNull(),
                parent_key,
                is_parent=True,
            )

    records_df = union_all(
        relations[name].select(inline(array(*records)))
        for name, records in records_by_relation.items()
    )
    failure_exprs = [
        when(col("number") == check_id, check.failures(col("rows"), col("has_parent")))
        for check_id, (_, check) in enumerate(checks)
    ]
    failures_df = (
        records_df.filter(col("number").isNotNull())
        .groupBy("number", "value")
        .agg(count("*").alias("rows"), bool_or("is_parent").alias("has_parent"))
        .groupBy("number")
        .agg(F.sum(coalesce(*failure_exprs)).alias("failures"))
    )
    checks_df = create_literal_df(
        records_df.sparkSession,
        [
            (check_id, name, check.kind, check.subject)
            for check_id, (name, check) in enumerate(checks)
        ],
        "number int, relation string, kind string, subject string",
    )
    report_df = (
        checks_df.join(failures_df, "number", "left")
        .drop("number")
        .fillna(0, ["failures"])
    )
    return report_df.withColumn("passed", col("failures") == 0)
