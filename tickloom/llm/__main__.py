"""``python -m tickloom.llm REPORT DATA_DIR [--output FOLDER]`` runs one of the built-in corpus reports."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tickloom.llm.queries import REPORTS
from tickloom.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="tickloom.llm", description="Reports on a training corpus."
    )
    parser.add_argument("report", choices=reports)
    parser.add_argument(
        "data_dir",
        help="the folder with documents, benchmark and embeddings as NAME.parquet",
    )
    parser.add_argument(
        "--output",
        help="write the report to this new folder as Parquet instead of showing it",
    )
    args = parser.parse_args(argv)
    result = reports[args.report](spark or build_session(), args.data_dir)
    if args.output is None:
        result.show()
    else:
        result.write.parquet(args.output, compression="zstd")


if __name__ == "__main__":
    main()
