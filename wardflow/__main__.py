"""Command line: run the demo queries, then extract, save and report.

    python -m wardflow --tables /data/healthcare [--skip-demos] [--output /shared/out/raw-data]
    python -m wardflow --database jdbc:postgresql://host/hospital --property user=reader ...

Prints the audit history and the extract report, and exits with status 1
when the extract fails. With ``--synthetic-fallback FOLDER``, synthetic
records are saved in that folder if the source cannot be read, never in the
place of an extract. On a cluster, submit this module with ``spark-submit``;
the session comes from the submission's settings.
"""

from __future__ import annotations

import argparse
import sys
import uuid

from pyspark.sql import SparkSession

from wardflow.operators import synthetic
from wardflow.plans import extract_report, sql_jobs
from wardflow.session import build_session, work_path
from wardflow.sources.jdbc import copy_tables


def _arguments(argv: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="wardflow", description=__doc__.splitlines()[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding patients.parquet, billing.parquet, ...")
    source.add_argument("--database", metavar="URL", help="JDBC URL of the database to read instead")
    parser.add_argument("--property", action="append", default=[], metavar="KEY=VALUE",
                        help="database option such as user, password or driver; may be repeated")
    parser.add_argument("--slices", type=int, default=8, help="parallel reads of each database table")
    parser.add_argument("--skip-demos", action="store_true", help="run only the extract")
    parser.add_argument("--output", help="CSV output folder (default: under the shared folder)")
    parser.add_argument("--synthetic-fallback", metavar="FOLDER",
                        help="save synthetic records here if the source cannot be read")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit on a cluster")
    return parser.parse_args(argv)


def _source_folder(spark: SparkSession, args: argparse.Namespace) -> str:
    """The folder of tables to work on; a database is copied to the shared folder first."""
    if args.tables:
        return args.tables
    folder = work_path(spark, "database", uuid.uuid4().hex)
    try:
        copy_tables(spark, args.database, folder, args.slices,
                    dict(pair.split("=", 1) for pair in args.property))
    except Exception as error:  # an unreachable database is a source that cannot be read
        raise sql_jobs.ExtractFailed(str(error)) from error
    return folder


def main(argv: list[str] | None = None) -> int:
    args = _arguments(argv)
    spark = build_session("wardflow-extract", master=args.master)
    try:
        output = args.output or work_path(spark, "exports", "raw-data")
        try:
            run = sql_jobs.full_run(spark, _source_folder(spark, args), skip_demos=args.skip_demos,
                                    output_dir=output)
            run.audit.show(truncate=80)
            report = run.report
        except sql_jobs.ExtractFailed as error:
            if not args.synthetic_fallback:
                raise
            print(f"extract failed, saving synthetic records instead: {error}", file=sys.stderr)
            report = extract_report.save_and_report(
                spark, synthetic.generate_records(spark, extract_report.FALLBACK_ROWS), "synthetic",
                args.synthetic_fallback)
        report.show(truncate=False)
    except Exception as error:  # the command line reports any failure as exit status 1
        print(f"extract failed: {error}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
