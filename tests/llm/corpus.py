"""Small test corpora. All texts are synthetic, and the unusual ones are deliberate edge cases."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from apronworks.plain_sql import render_sql
from apronworks.sources.tables import create_literal_df, table_path

SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row id_key text_key size score draw slot origin bytes spans windows copy kept offset a.b".split()


def prose(seed: int, count: int) -> str:
    """Generate ``count`` synthetic words, with a full stop about every dozen words and occasional newlines."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeiouéü"]
    words = ("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count))
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0] for word in words
    ).rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  Leading and  trailing \n\n",
    "no\u00a0break\u2003em\u0085next \u00a0 line\x1c \u3000wide \u0301mark",
    "naïve 東京 🙂 ΟΔΟΣ İx \x00 nul 's  it's <|endoftext|> #1 <b>&amp;</b>",
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "go " * 300,
    "x" * 3000,
    prose(0, 40_000),
]

# The edge-case texts, followed by duplicate rows, an id with two texts, null ids and the int64 min and max ids.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    *[(50, prose(1, 120))] * 3,
    (51, prose(2, 120)),
    (51, prose(3, 120)),
    (None, prose(4, 120)),
    (None, prose(5, 120)),
    (None, None),
    (-(2**63), prose(6, 90)),
    (2**63 - 1, prose(7, 90)),
]


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows and add ``CONFLICTING_COLUMNS``."""
    padded = [(*row, None, None)[:4] for row in rows]
    return create_literal_df(spark, padded, SCHEMA).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def labels(spark: SparkSession, rows) -> DataFrame:
    return create_literal_df(spark, list(rows), "doc_id long, label int")


def read_sample_column(source: str, table_name: str, name: str) -> dict:
    """Read a sample table column into a dict keyed by ``doc_id``."""
    table = pq.read_table(table_path(source, table_name)).sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table[name].to_pylist()))


def run_corpus_sql(source: str, name: str) -> list[dict]:
    """Run the named SQL query in DuckDB against the ``documents`` table in ``source``."""
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(source, "documents")).create_view("documents")
        result = conn.sql(render_sql(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
