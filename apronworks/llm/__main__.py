"""CLI entry point: ``python -m apronworks.llm <result> --source <folder> --output <folder>``."""

import argparse
from collections.abc import Sequence

from apronworks.llm import queries
from apronworks.session import build_session
from apronworks.sources.tables import write_table

RESULTS = {
    "rule_verdicts": queries.rule_verdicts,
    "quality_scores": queries.quality_scores,
    "toxicity_scores": queries.toxicity_scores,
    "near_duplicates": queries.near_duplicates,
    "repeated_passages": queries.repeated_passages,
    "repeats_by_bytes_and_words": queries.repeats_by_bytes_and_words,
    "source_mix": queries.source_mix,
    "packed_pieces": queries.packed_pieces,
    "token_stream": queries.token_stream,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Compute one ready-made corpus result, and store it as a table of that name."""
    parser = argparse.ArgumentParser("apronworks.llm", description=main.__doc__)
    parser.add_argument("result", choices=RESULTS)
    parser.add_argument(
        "--source", required=True, help="folder of the documents and labels tables"
    )
    parser.add_argument("--output", required=True, help="folder to write to")
    args = parser.parse_args(argv)
    query = RESULTS[args.result]
    spark = build_session()
    query_kwargs = {"output": args.output} if query is queries.token_stream else {}
    write_table(query(spark, args.source, **query_kwargs), args.output, args.result)


if __name__ == "__main__":
    main()
