"""Line-level parsing and validation of incoming JSON Lines telemetry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from apronworks.functions import parse_object
from apronworks.sources.schemas import RAW_SCHEMAS

OK = "ok"
BLANK = "blank"
MALFORMED = "malformed"
NO_ID = "no_id"

QUARANTINE_SCHEMA = f"{RAW_SCHEMAS['telemetry_inbox']}, verdict string"
_RECORD_SCHEMA = RAW_SCHEMAS["raw_telemetry"]


def parse_lines(inbox: DataFrame, strict: bool = False) -> DataFrame:
    """Parse each line into raw telemetry fields and add its validation result as ``verdict``.

    A line is blank, malformed (not a single complete JSON object), missing a reading ID, or ok; only
    the first three keep their raw text. If ``strict``, a malformed line fails the job.
    """
    # The generator blocks predicate pushdown, which would parse the JSON again for each downstream filter.
    record = explode(array(parse_object("line", _RECORD_SCHEMA)))
    on_malformed = lit(MALFORMED)
    if strict:
        on_malformed = raise_error(
            format_string("line %s of %s is malformed", "line_id", "file_name")
        )
    verdict = (
        when(col("_record.reading_id").isNotNull(), OK)
        .when(col("_record").isNotNull(), NO_ID)
        .when(col("line").rlike(r"[^ \t\r\n]"), on_malformed)
        .otherwise(BLANK)
    )
    fields = [f"_record.{name}" for name in StructType.fromDDL(_RECORD_SCHEMA).names]
    parsed = inbox.withColumn("_record", record)
    lines = parsed.select(*inbox.columns, verdict.alias("verdict"), *fields)
    return lines.withColumn("line", when(col("verdict") != OK, col("line")))


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return lines.filter(col("verdict") == OK).drop("line", "verdict")


def rejected(lines: DataFrame) -> DataFrame:
    """Return the invalid lines to quarantine, with their raw text and ``verdict``."""
    invalid_lines = lines.filter(col("verdict") != OK)
    return invalid_lines.select(
        "line_id", "file_name", "delivered_at", "line", "verdict"
    )
