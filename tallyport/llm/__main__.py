"""``python -m tallyport.llm QUERY --data FOLDER --save FOLDER`` runs one corpus query."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyport.llm.queries import QUERIES
from tallyport.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv`` and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "tallyport.llm", description="Prepare a training corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=inspect.getdoc(query).replace("%", "%%")
        )
        subparser.add_argument("--data", required=True, help="folder of input tables")
        subparser.add_argument(
            "--save", required=True, help="new folder for the result, as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.query(spark, args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
