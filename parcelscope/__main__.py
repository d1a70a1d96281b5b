"""Command-line runner.

    python -m parcelscope build SOURCE_DIR DEST_DIR [--format csv]
        Validate, build, reconcile and publish one analytics run.
    python -m parcelscope show JOB SOURCE_DIR [--rows N]
        Run one job of ``parcelscope.plans.jobs`` and print its first rows.
    python -m parcelscope slices SNAPSHOT_DIR [--rows N]
        Answer the dashboard's slices from a stored snapshot alone.

``show`` (for jobs that work on a slice) and ``slices`` take ``--year``,
``--state`` and ``--min-eligible``.

Under ``spark-submit`` the cluster's session settings apply; jobs that write
scratch tables use the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from parcelscope.session import build_session


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="parcelscope")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build", help="validate, build and publish one run")
    b.add_argument("source_dir")
    b.add_argument("dest_dir")
    b.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="source file format")
    s = sub.add_parser("show", help="run one job and print its rows")
    s.add_argument("job")
    s.add_argument("source_dir")
    stored = sub.add_parser("slices", help="answer slices from a stored snapshot")
    stored.add_argument("snapshot_dir")
    for command in (s, stored):
        command.add_argument("--rows", type=int, default=20)
        command.add_argument("--year")
        command.add_argument("--state")
        command.add_argument("--min-eligible", type=int)
    args = parser.parse_args(argv)
    given = {name: value for name in ("year", "state", "min_eligible") if (value := getattr(args, name, None)) is not None}

    spark = build_session()
    if args.command == "build":
        from parcelscope.plans.publish import build_analytics

        build_analytics(spark, args.source_dir, args.dest_dir, fmt=args.format).show(truncate=False)
    elif args.command == "slices":
        from parcelscope.plans.dashboard import stored_slices

        stored_slices(spark, args.snapshot_dir, **given).orderBy("year", "state").show(args.rows, truncate=False)
    else:
        from parcelscope.plans import jobs

        job = getattr(jobs, args.job, None)
        if job is None or args.job.startswith("_"):
            parser.error(f"unknown job {args.job}")
        if unknown := given.keys() - inspect.signature(job).parameters.keys():
            parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
        job(spark, args.source_dir, **given).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
