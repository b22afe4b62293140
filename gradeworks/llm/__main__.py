"""Run a built-in corpus query and save its result: ``python -m gradeworks.llm NAME --data DIR --output DIR``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from gradeworks.llm import queries
from gradeworks.session import build_session
from gradeworks.sources.parquet import write_parquet

QUERIES = (
    queries.warc_round_trip,
    queries.html_extraction,
    queries.language_id,
    queries.quality_rules,
    queries.quality_classifier,
    queries.jaccard_join,
    queries.suffix_dedup,
    queries.bpe_round_trip,
    queries.sequence_packing,
    queries.hilbert_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="gradeworks.llm", description="Corpus operators on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--data", required=True, help="folder with one Parquet table per name"
        )
        subparser.add_argument(
            "--output", required=True, help="where the result goes, as a Parquet table"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"gradeworks {args.query.__name__}"
    )
    write_parquet(args.query(spark, args.data), args.output)


if __name__ == "__main__":
    main()
