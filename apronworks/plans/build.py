"""Publish models and run their data quality checks."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from apronworks.plans.models import LazyRelations, Model, get_declared_checks
from apronworks.quality.checks import Expression, quality_report
from apronworks.session import run_concurrently
from apronworks.sources.tables import write_table

PASSED = "passed"
FAILED = "failed"
SKIPPED = "skipped"

# Every row fails this check, so its failure count gives the row count without an extra scan.
_ROW_COUNT_CHECK = Expression("row_count", "false")


class BuildResult(NamedTuple):
    """The outcome of building one model. Skipped models have no counts."""

    model: Model
    outcome: str
    row_count: int | None = None
    checks_failed: int | None = None


def publish_model(model: Model, df: DataFrame, target: str) -> DataFrame:
    """Register a model as a temporary view. For a mart, first overwrite its table in ``target``."""
    if model.is_table:
        df = write_table(df, target, model.name)
    df.createOrReplaceTempView(model.name)
    return df


def build(
    spark: SparkSession, models: Sequence[Model], source: str, target: str
) -> list[BuildResult]:
    """Publish all models, then run their checks. Failed checks do not block downstream models."""
    return _publish_and_check(LazyRelations(spark, source), models, target)


def build_gated(
    spark: SparkSession, models: Sequence[Model], source: str, target: str
) -> list[BuildResult]:
    """Publish each model only after all its parents have passed their checks.

    A skipped mart keeps the table from its previous build.
    """
    relations = LazyRelations(spark, source)
    results: dict[str, BuildResult] = {}

    def is_ready(model: Model) -> bool:
        return model.name not in results and all(
            parent in results and results[parent].outcome == PASSED
            for parent in model.parents
        )

    while ready := [model for model in models if is_ready(model)]:
        results |= {
            result.model.name: result
            for result in _publish_and_check(relations, ready, target)
        }
    return [results.get(model.name, BuildResult(model, SKIPPED)) for model in models]


def _publish_and_check(
    relations: LazyRelations, models: Sequence[Model], target: str
) -> list[BuildResult]:
    def publish_one(model: Model) -> None:
        published_df = publish_model(
            model, model.define(relations.spark, relations.source), target
        )
        if not model.pruned:
            relations[model.name] = published_df

    run_concurrently(relations.spark, [partial(publish_one, model) for model in models])
    checks = get_declared_checks(models) + [
        (model.name, _ROW_COUNT_CHECK) for model in models
    ]
    failures = {
        (row.relation, row.kind, row.subject): row.failures
        for row in quality_report(relations, checks).collect()
    }

    def get_result(model: Model) -> BuildResult:
        checks_failed = sum(
            failures[model.name, check.kind, check.subject] > 0
            for check in model.checks
        )
        row_count = failures[
            model.name, _ROW_COUNT_CHECK.kind, _ROW_COUNT_CHECK.subject
        ]
        return BuildResult(
            model, FAILED if checks_failed else PASSED, row_count, checks_failed
        )

    return [get_result(model) for model in models]
