"""Readers and writers for CSV and JSON Lines, the ingestion and export formats.

Dataset ``name`` is stored at ``<folder>/<name>.csv`` or ``<folder>/<name>.jsonl``, as a single file
or a directory of part files, optionally gzipped. Writers overwrite only that dataset and leave the
rest of the folder unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, replace, when

from apronworks.sources.scratch import replacing

# Escape quotes by doubling them, per RFC 4180, and preserve leading and trailing whitespace.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Gzip is not splittable, so keep each file small enough for a single task.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 250_000,
}


def _parse_mode(strict: bool) -> str:
    return "FAILFAST" if strict else "PERMISSIVE"


def find_unclosed_quote_line(spark: SparkSession, folder: str, name: str) -> str | None:
    """Return a line of a CSV dataset with an unclosed quote, or None. Large files are read in parallel."""
    lines = spark.read.text(f"{folder}/{name}.csv")
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    return lines.agg(F.min(when(quote_count % 2 == 1, col("value")))).first()[0]


def read_csv(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: str,
    strict: bool = True,
    line_breaks: bool | None = None,
) -> DataFrame:
    """Read CSV with a header. Empty strings become null; all other text is preserved.

    Spark can split a file across tasks only if no quoted value contains a line break. By default
    the input is scanned for one first. ``line_breaks=True`` skips the scan and reads each file in a
    single task, and ``False`` raises an error on a multiline record. No record is lost either way.

    If ``strict``, a header that does not match the schema (ignoring case) or a value of the wrong
    type fails the read. Otherwise columns are matched by position and invalid values become null.
    """
    unclosed_line = (
        None if line_breaks else find_unclosed_quote_line(spark, folder, name)
    )
    if unclosed_line and line_breaks is False:
        raise ValueError(
            f"a record of {name}.csv goes on past the end of the line {unclosed_line[:200]!r}"
        )
    return spark.read.csv(
        f"{folder}/{name}.csv",
        schema=schema,
        multiLine=bool(line_breaks or unclosed_line),
        enforceSchema=not strict,
        mode=_parse_mode(strict),
        **_CSV_DIALECT,
    )


def export_csv(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write CSV with a header in every part file, and return the rows as read back."""
    with replacing(rows.sparkSession, f"{folder}/{name}.csv") as path:
        rows.write.csv(path, **_CSV_DIALECT)
    return read_csv(
        rows.sparkSession, folder, name, rows.schema.toDDL(), line_breaks=True
    )


def read_jsonl(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: str,
    strict: bool = True,
    malformed: str | None = None,
) -> DataFrame:
    """Read JSON Lines. If ``strict``, a line that does not match the schema fails the read.

    Otherwise unparseable fields become null, and the corrupt record column named by ``malformed``
    holds the raw line.
    """
    return spark.read.json(
        f"{folder}/{name}.jsonl",
        schema=f"{schema}, {malformed} string" if malformed else schema,
        mode=_parse_mode(strict),
        columnNameOfCorruptRecord=malformed,
    )


def count_jsonl(spark: SparkSession, folder: str, name: str) -> int:
    """Count the lines in a JSON Lines dataset without parsing them."""
    return spark.read.text(f"{folder}/{name}.jsonl").count()


def export_jsonl(
    rows: DataFrame, folder: str, name: str, gzipped: bool = False
) -> DataFrame:
    """Write UTF-8 JSON Lines, omitting null fields, and return the rows as read back."""
    with replacing(rows.sparkSession, f"{folder}/{name}.jsonl") as path:
        rows.write.options(**(_GZIP_OPTIONS if gzipped else {})).json(path)
    return read_jsonl(rows.sparkSession, folder, name, rows.schema.toDDL())
