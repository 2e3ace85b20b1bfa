"""Jobs that export reports as CSV for dashboards."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from apronworks.fleet import (
    components,
    costs,
    degradation,
    experiment,
    health,
    survival,
)
from apronworks.fleet import queries as fleet
from apronworks.ml.effects import fit_effects_with_holdout
from apronworks.ml.examples import SingleClassError
from apronworks.operators.reshape import union_all
from apronworks.plans.models import MODELS
from apronworks.session import run_concurrently
from apronworks.sources.files import export_csv
from apronworks.sources.scratch import resolve_output_folder, temporary_folder
from apronworks.sources.tables import create_literal_df, read_table, write_table
from apronworks.stats.labels import LABEL
from apronworks.stats.protocols import PROTOCOL, ab_report, filter_to_experiment_arms
from apronworks.stats.queries import component_outcomes
from apronworks.stats.significance import contingency_table, wilson_interval

DerivedReports = Mapping[str, Mapping[str, Callable[[DataFrame], DataFrame]]]

# Maps each fleet export to the column summed for its control total.
CONTROL_COLUMNS = {
    "fleet_health_daily": "total_components_monitored",
    "degradation_funnel": "critical_count",
    "component_survival": "days_to_failure",
    "maintenance_costs": "annual_maintenance_cost",
    "maintenance_experiment": "total_components",
    "high_risk_components": "warning_count",
}

# Reports derived from each export without rescanning the readings.
_SUMMARIES: DerivedReports = {
    "fleet_health_daily": {"mean_fleet_health": health.mean_fleet_health},
    "component_survival": {"mtbf": survival.mtbf},
    "maintenance_costs": {"cost_summary": costs.cost_summary},
    "maintenance_experiment": {"experiment_overall": experiment.experiment_overall},
}
_CHART_DATA: DerivedReports = {
    "component_survival": {"survival_curve": survival.survival_curve},
    "maintenance_costs": {"cost_distribution": costs.cost_distribution},
    "maintenance_experiment": {"experiment_rates": experiment.experiment_rates},
}


def export_fleet_reports(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    marts: str | None = None,
    chart_data: bool = False,
) -> DataFrame:
    """Export the six fleet reports and their summaries, returning each report's row count and control total.

    ``marts`` is the folder of tables published by the fleet build. If omitted, the marts are rebuilt
    in a temporary folder. ``chart_data`` also exports the datasets for the standard charts.
    """
    output = resolve_output_folder(spark, output, "fleet-reports")

    def export_report(name: str, report_df: DataFrame) -> DataFrame:
        if name in MODELS:
            report_df = (
                read_table(spark, marts, name)
                if marts
                else write_table(report_df, staging_dir, name)
            )
        exported_df = export_csv(report_df, output, name)
        # Prefer the mart table: unlike its CSV export, it distinguishes empty strings from nulls.
        materialized_df = report_df if name in MODELS else exported_df
        derived_reports = {
            **_SUMMARIES.get(name, {}),
            **(_CHART_DATA.get(name, {}) if chart_data else {}),
        }
        for summary_name, build_summary in derived_reports.items():
            export_csv(
                build_summary(materialized_df), f"{output}/summaries", summary_name
            )
        return exported_df.agg(
            lit(name).alias("export_name"),
            count("*").alias("row_count"),
            coalesce(F.sum(CONTROL_COLUMNS[name]), lit(0)).alias("control_total"),
        )

    with temporary_folder(spark, "fleet-staging") as staging_dir:
        reports = _build_fleet_reports(spark, source, staging_dir)
        return union_all(
            run_concurrently(
                spark, [partial(export_report, *report) for report in reports.items()]
            )
        )


def _build_fleet_reports(
    spark: SparkSession, source: str, staging_dir: str
) -> dict[str, DataFrame]:
    """Build the six fleet reports, staging the readings so their JSON is parsed only once."""
    telemetry_df = fleet.stg_telemetry(spark, source, components.RISK_FIELDS)
    readings_df = write_table(
        telemetry_df.drop("flight_hours_at_reading"), staging_dir, "readings"
    )
    components_df = fleet.stg_components(spark, source)
    return {
        "fleet_health_daily": health.compute_daily_fleet_health(readings_df),
        "degradation_funnel": degradation.build_degradation_funnel(readings_df),
        "component_survival": survival.component_survival(components_df, readings_df),
        "maintenance_costs": costs.maintenance_costs(readings_df),
        "maintenance_experiment": experiment.summarize_maintenance_experiment(
            readings_df, components_df
        ),
        "high_risk_components": components.summarize_component_risk(readings_df),
    }


def export_ab_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Export a one-row A/B comparison of the two maintenance protocols, with supporting tables.

    These are the contingency table, each arm's failure rate and confidence interval, the logistic
    regression effects and their holdout scores. If the model cannot be fitted because there is only
    one class, the last two contain an ``error`` message instead.
    """
    output = resolve_output_folder(spark, output, "ab-report")
    outcomes_df = component_outcomes(spark, source)
    experiment_df = filter_to_experiment_arms(outcomes_df)

    def export_significance_tests() -> DataFrame:
        export_csv(
            contingency_table(experiment_df, PROTOCOL, LABEL),
            output,
            "contingency_table",
        )
        export_csv(
            wilson_interval(experiment_df, LABEL, [PROTOCOL]), output, "failure_rates"
        )
        return export_csv(ab_report(outcomes_df), output, "ab_report")

    def export_effects() -> None:
        try:
            effects_df, holdout_scores_df = fit_effects_with_holdout(outcomes_df)
        except SingleClassError as error:
            effects_df = holdout_scores_df = create_literal_df(
                spark, [(str(error),)], "error string"
            )
        export_csv(effects_df, output, "failure_effects")
        export_csv(holdout_scores_df, output, "held_out_scores")

    report_df, _ = run_concurrently(spark, [export_significance_tests, export_effects])
    return report_df
