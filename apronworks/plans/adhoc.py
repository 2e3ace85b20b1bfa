"""Ad hoc SQL queries that reference raw tables and models by name."""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from apronworks.fleet import queries as fleet
from apronworks.plans.models import MODELS
from apronworks.sources.schemas import RAW_SCHEMAS
from apronworks.sources.tables import read_table

RELATIONS = (
    {name: partial(read_table, name=name) for name in RAW_SCHEMAS}
    | {name: model.define for name, model in MODELS.items()}
    | {"reading_severities": fleet.reading_severities}
)

# Pre-aggregate readings to one row per aircraft and month before the join. This avoids skew from
# high-volume aircraft and allows counting aircraft without DISTINCT.
OPERATOR_SCORECARD = """
WITH aircraft_months AS (
    SELECT aircraft_id,
           trunc(CAST(reading_timestamp AS DATE), 'month') AS month,
           count(reading_timestamp) AS readings,
           count_if(status IN ('WARNING', 'CRITICAL')) AS alerts,
           sum(alert_severity_score) AS severity_sum,
           count(alert_severity_score) AS severity_count
    FROM reading_severities
    GROUP BY ALL
)
SELECT operator,
       month,
       sum(readings) AS readings,
       count(*) AS aircraft_reporting,
       sum(alerts) AS alerts,
       sum(alerts) / sum(readings) AS alert_rate,
       try_divide(sum(severity_sum), sum(severity_count)) AS avg_severity
FROM aircraft_months JOIN stg_aircraft USING (aircraft_id)
WHERE readings > 0
GROUP BY operator, month
"""


def run_sql(
    spark: SparkSession, source: str, text: str, marts: str | None = None
) -> DataFrame:
    """Run a Spark SQL query that may reference any of :data:`RELATIONS`.

    Relations mentioned in the query are registered as temporary views. Marts are read from the
    build output directory ``marts`` if given, and otherwise computed from the raw tables.
    """
    for name in RELATIONS.keys() & re.findall(r"\w+", text.lower()):
        is_published = marts is not None and name in MODELS and MODELS[name].is_table
        df = (
            read_table(spark, marts, name)
            if is_published
            else RELATIONS[name](spark, source)
        )
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def operator_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly reading, aircraft, alert and severity metrics for each registered operator."""
    return run_sql(spark, source, OPERATOR_SCORECARD)
