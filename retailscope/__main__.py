"""Command line: run one job over a folder of tables.

    python -m retailscope list
    python -m retailscope run customer_segments --data /data/retail --out /data/out/segments
    python -m retailscope run stream_at_risk --data /data/retail --show 20
    python -m retailscope run dashboard_refresh --data /data/retail --state shop --out /data/out/views

Stream jobs run again with the same ``--state`` continue where the last run stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from retailscope.plans.catalog import jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="retailscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the Parquet tables")
    run.add_argument("--state", help="name under which a stream job keeps its state from run to run")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)

    catalog = jobs()
    if args.command == "list":
        for name, fn in catalog.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in catalog:
        print(f"unknown job {args.job!r}; see 'python -m retailscope list'", file=sys.stderr)
        return 2

    job, options = catalog[args.job], {}
    if args.state:
        if "state" not in inspect.signature(job).parameters:
            print(f"{args.job} keeps no state", file=sys.stderr)
            return 2
        options["state"] = args.state

    from retailscope.session import build_session
    from retailscope.streaming.queries import print_frame

    spark = build_session(args.master)
    result = job(spark, args.data, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        print_frame(result, args.show)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
