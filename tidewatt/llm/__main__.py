"""Run a corpus job on a data directory: ``python -m tidewatt.llm JOB --data-dir DIR [--save PATH]``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tidewatt.llm import jobs
from tidewatt.plans.catalog import get_public_functions
from tidewatt.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser("tidewatt.llm", description=jobs.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in get_public_functions(jobs).items():
        if list(inspect.signature(job).parameters) == ["spark", "data_dir"]:
            job_parser = subparsers.add_parser(name, help=job.__doc__)
            job_parser.add_argument("--data-dir", required=True)
            job_parser.add_argument(
                "--save", help="write the result as Parquet instead of showing it"
            )
            job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result_df = args.job(
        spark or build_session(f"tidewatt {args.job.__name__}"), args.data_dir
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
