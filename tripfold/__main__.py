"""Command line: ``python -m tripfold <command> ...`` (or via ``spark-submit``).

Commands:

* ``build DATA_DIR`` - build the marts behind the quality gate and print the
  check outcomes; ``--strict`` exits non-zero when an error check fails.
* ``checks DATA_DIR`` - print one pass / warn / error line per check.
* ``nightly LANDING LOOKUPS_DIR WAREHOUSE`` - land new delivered-line files,
  skip when nothing arrived, else rebuild, check and publish.
* ``job NAME DATA_DIR OUTPUT`` - run one job and write its result as Parquet.

Paths may be local folders or any URI Spark can read and write.  Outputs of
``build`` go under ``--warehouse`` (default: ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from tripfold.plans import jobs
from tripfold.plans.quality import QualityGateError, failed_error_checks
from tripfold.session import build_session


def _job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__
                  and not n.startswith("_")
                  and list(inspect.signature(f).parameters) == ["spark", "data_dir"]
                  and inspect.signature(f).return_annotation in ("DataFrame", DataFrame))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripfold", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)
    b = sub.add_parser("build")
    b.add_argument("data_dir")
    b.add_argument("--warehouse", default=None)
    b.add_argument("--tolerant", action="store_true", help="end normally when checks fail")
    c = sub.add_parser("checks")
    c.add_argument("data_dir")
    n = sub.add_parser("nightly")
    n.add_argument("landing")
    n.add_argument("lookups_dir")
    n.add_argument("warehouse")
    n.add_argument("--tolerant", action="store_true", help="end normally when checks fail")
    n.add_argument("--stop-on-malformed", action="store_true")
    j = sub.add_parser("job")
    j.add_argument("name", choices=_job_names())
    j.add_argument("data_dir")
    j.add_argument("output")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    try:
        if args.command == "build":
            try:
                marts = jobs.build_marts(spark, args.data_dir, warehouse=args.warehouse,
                                         strict=not args.tolerant)
            except QualityGateError as err:
                print(err, file=sys.stderr)
                return 2
            marts["checks"].show(truncate=False)
        elif args.command == "checks":
            results = jobs.run_quality_checks(spark, args.data_dir).cache()
            results.show(truncate=False)
            if failed_error_checks(results):
                return 2
        elif args.command == "nightly":
            from tripfold.plans.nightly import nightly_build
            from tripfold.sources.tables import load_lookups, read_table
            try:
                result = nightly_build(spark, args.landing, load_lookups(spark, args.lookups_dir),
                                       args.warehouse, strict=not args.tolerant,
                                       stop_on_malformed=args.stop_on_malformed,
                                       marks=read_table(spark, args.lookups_dir, "ingest_marks"))
            except QualityGateError as err:
                print(err, file=sys.stderr)
                return 2
            print(f"new lines: {result.new_lines}; built: {result.built}; "
                  f"published: {result.published}; failed checks: {result.failed_checks}")
        elif args.command == "job":
            getattr(jobs, args.name)(spark, args.data_dir).write.mode("overwrite").parquet(
                args.output)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
