"""Run one job from the command line and write its result.

    python -m refundline --list
    python -m refundline notice_run /data/tables /data/out/notice_run [--format parquet] [--master local[8]]

The session's checkpoint folder comes from ``spark.checkpoint.dir`` (set by
the cluster or with ``--conf``); the output path must not exist yet.
"""

from __future__ import annotations

import argparse

from refundline.catalog import JOBS
from refundline.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="refundline", description="Run a claims job and write its result.")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master")
    parser.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    parser.add_argument("--list", action="store_true", help="list the jobs and stop")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(JOBS):
            print(f"{name}: {(JOBS[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if not (args.job and args.tables_dir and args.out):
        parser.error("job, tables_dir and out are required")
    conf = dict(kv.split("=", 1) for kv in args.conf)
    spark = build_session(f"refundline-{args.job}", master=args.master, **conf)
    JOBS[args.job](spark, args.tables_dir).write.mode("errorifexists").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
