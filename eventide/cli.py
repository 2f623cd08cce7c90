"""Run one job from the shell and write its result.

    python -m eventide.cli <job> --input <exports folder> --output <folder> [--dead-letter <folder>]
    python -m eventide.cli --list

Routing jobs write one sub-folder per destination (``destination=<name>``),
all committed by one write. Jobs that reject malformed records write them,
raw, to ``--dead-letter``. Re-keyed output is hash-partitioned by the new key
so that equal keys share a partition. The Spark session comes from the
environment (``spark-submit`` settings or a local default).

With ``--records``, a job writes keyed records to named topics instead (see
``eventide.plans.topic_jobs``); ``--topic orders=shop.orders`` names a topic that it reads or writes.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from eventide.plans import ads, catalog, clicks, devices, ingest, logs, loyalty, payments, preferences, profiles, rides, towers
from eventide.plans.topic_jobs import write_records

MODULES = (towers, clicks, payments, catalog, ads, loyalty, rides, preferences, logs, devices, ingest, profiles)

def _rejected_purchases(spark, base_dir):
    return catalog.decode_purchase_payloads(catalog.purchases(spark, base_dir))[1]


def _unparsable_charges(spark, base_dir):
    return payments.split_charges(payments.payment_records(spark, base_dir))[1]


def _malformed_clicks(spark, base_dir):
    return clicks.rekey_by_user(clicks.clicks(spark, base_dir))[1]


def _retry_records(spark, base_dir):
    df = payments.payment_records(spark, base_dir, headers=True)
    return payments.outgoing_retry_records(payments.backoff_route(df, payments.attempt_number("headers")))


# Rejected records of jobs that quarantine malformed input.
DEAD_LETTERS = {
    "decode_purchases": _rejected_purchases,
    "enrich_json_purchases": _rejected_purchases,
    "parse_charge_values": _unparsable_charges,
    "rekey_clicks_by_user": _malformed_clicks,
}

# Extra outputs written next to the result: retry-bound records carry their
# attempt count in the outgoing ``attempt`` header.
SIDE_OUTPUTS = {"retry_with_backoff": ("retry_records", _retry_records)}

# Output columns whose equal values must share a partition.
KEYED_OUTPUTS = {"rekey_clicks_by_user": "key"}

# Output column to partition by, for jobs whose rows go to named destinations.
DESTINATION_COLUMNS = {
    "route_payment_retries": "destination",
    "retry_with_backoff": "destination",
    "outbox_orders": "destination",
    "route_device_parity": "route",
    "fanout_fanin_status_codes": "branch",
    "early_final_ping_counts": "phase",
}


def available_jobs() -> dict:
    """Every public job function ``(spark, base_dir) -> DataFrame`` of the plan modules."""
    jobs = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", None) == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "base_dir"):
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventide", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("--input", help="folder holding the <table>.parquet exports")
    parser.add_argument("--output", help="folder to write the result to")
    parser.add_argument("--dead-letter", help="folder for rejected records of jobs that quarantine input")
    parser.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "error"])
    parser.add_argument("--records", action="store_true", help="write keyed records, by topic, instead of the result's columns")
    parser.add_argument("--topic", action="append", default=[], metavar="NAME=ACTUAL", help="actual name of a topic, read or written")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs or not args.input or not args.output:
        parser.error("need a known job, --input and --output")
    spark = SparkSession.builder.appName(f"eventide-{args.job}").getOrCreate()
    for name, actual in (t.split("=", 1) for t in args.topic):
        spark.conf.set(f"eventide.topic.{name}", actual)
    if args.records:
        write_records(spark, args.job, args.input, args.output, args.mode)
        return 0
    result = jobs[args.job](spark, args.input)
    if args.job in KEYED_OUTPUTS:
        result = result.repartition(KEYED_OUTPUTS[args.job])
    if args.job in DESTINATION_COLUMNS:
        # Few large files per destination, with skewed destinations split.
        result = result.hint("rebalance", DESTINATION_COLUMNS[args.job])
    writer = result.write.mode(args.mode)
    if args.job in DESTINATION_COLUMNS:
        writer = writer.partitionBy(DESTINATION_COLUMNS[args.job])
    writer.parquet(args.output)
    if args.dead_letter and args.job in DEAD_LETTERS:
        DEAD_LETTERS[args.job](spark, args.input).write.mode(args.mode).parquet(args.dead_letter)
    if args.job in SIDE_OUTPUTS:
        name, side = SIDE_OUTPUTS[args.job]
        side(spark, args.input).write.mode(args.mode).partitionBy("destination").parquet(f"{args.output}_{name}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
