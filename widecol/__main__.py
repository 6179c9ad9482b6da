"""Run one batch job and save its result: ``python -m widecol JOB DATA_DIR OUT_DIR``.

Typically launched with ``spark-submit``; the job reads its input tables
from DATA_DIR and its result is written to OUT_DIR as Parquet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from widecol.plans import JOBS


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write its result; returns the exit code."""
    parser = argparse.ArgumentParser(prog="widecol", description="Run a widecol batch job.")
    parser.add_argument("job", choices=sorted(JOBS), help="job to run")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("out_dir", help="where the job's result is written as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"widecol-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
