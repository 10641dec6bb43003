"""Run one named job over a lake directory and store its rows as Parquet.

    python -m marketlake <job> <lake_dir> <output_dir> [--master local[8]]
    python -m marketlake --list
"""

from __future__ import annotations

import argparse
import sys

from marketlake.plans.registry import JOBS
from marketlake.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marketlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("lake_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output_dir", nargs="?", help="where the job's rows are written")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.lake_dir and args.output_dir) or args.job not in JOBS:
        parser.print_usage(sys.stderr)
        return 2
    spark = build_session(args.master) if args.master else build_session()
    JOBS[args.job](spark, args.lake_dir).write.mode("overwrite").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
