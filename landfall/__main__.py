"""Command-line jobs, for ``spark-submit`` or ``python -m landfall``.

    python -m landfall ingest ROOT STAGING [--bucket mybucket] [--key people.csv]
    python -m landfall stream STAGING CHECKPOINT [--table people_db.people] [--trigger "10 seconds"]
    python -m landfall wordcount INPUT OUTPUT
    python -m landfall sql "SELECT ..."

The session comes from the submitting environment (master, resources,
``spark.checkpoint.dir``); nothing here sets cluster options.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="landfall")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("ingest", help="land one CSV object in a staging directory")
    p.add_argument("root", help="object store root, e.g. s3a://store or a folder")
    p.add_argument("staging")
    p.add_argument("--bucket", default="mybucket")
    p.add_argument("--key", default="people.csv")
    p.add_argument("--format", default="csv", choices=["csv", "parquet", "json", "orc"])

    p = sub.add_parser("stream", help="stream staged files into the people table")
    p.add_argument("staging")
    p.add_argument("checkpoint")
    p.add_argument("--table", default="people_db.people")
    p.add_argument("--namespace-location", default=None)
    p.add_argument("--provider", default="parquet")
    p.add_argument("--trigger", default="10 seconds", help='an interval such as "10 seconds", or available_now')

    p = sub.add_parser("wordcount", help="count words of a directory of text files")
    p.add_argument("input")
    p.add_argument("output")

    p = sub.add_parser("sql", help="run SQL over the managed tables and print the result")
    p.add_argument("query")
    p.add_argument("--namespace-location", default=None, help="location of people_db, as given to the stream job")
    p.add_argument("--rows", type=int, default=100)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"landfall-{args.job}").getOrCreate()

    if args.job == "ingest":
        from landfall.plans.flows import ingest

        types = ingest(spark, args.root, args.bucket, args.key, args.staging, args.format)
        print(f"staged {args.bucket}/{args.key} into {args.staging} with types {types}")
    elif args.job == "stream":
        from landfall.streaming.people import run_people_stream

        q = run_people_stream(spark, args.staging, args.checkpoint, table=args.table,
                              namespace_location=args.namespace_location, provider=args.provider,
                              trigger=args.trigger)
        if q.isActive:
            q.awaitTermination()
    elif args.job == "wordcount":
        from landfall.plans.flows import word_count

        n = word_count(spark, args.input, args.output).count()
        print(f"wrote {n} word counts to {args.output}")
    elif args.job == "sql":
        from landfall.catalog import query
        from landfall.streaming.people import find_people_table

        find_people_table(spark, args.namespace_location)
        query(spark, args.query).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
