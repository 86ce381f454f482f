"""Command line: ``python -m cinesift <job> <data_dir> [--show N] [--out PATH]``.

Runs one named job over a folder of raw feeds and prints (or writes) its
result; ``python -m cinesift list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import sys

from cinesift.plans.registry import JOBS
from cinesift.session import local_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cinesift")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the raw feeds as <name>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--cores", type=int, default=8)
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.data_dir:
        parser.error("unknown job or missing data folder")
    spark = local_session(args.cores)
    df = JOBS[args.job](spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
