"""Command line: ``python -m storeledger refresh RAW_FOLDER TARGET_FOLDER``.

Runs the restartable warehouse refresh (clean the raw tables, build the star
schema) with the session that ``spark-submit`` or the environment provides,
and prints the tables written.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from storeledger.plans import warehouse
from storeledger.session import DEFAULT_CONF


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m storeledger")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="clean the raw tables and build the warehouse")
    refresh.add_argument("raw", help="folder with one <table>.parquet per raw table")
    refresh.add_argument("target", help="folder for the cleaned and warehouse table sets")
    refresh.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    builder = SparkSession.builder.appName("storeledger-refresh")
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    warehouse.refresh_warehouse(spark, args.raw, args.target, args.format).show(50, truncate=False)


if __name__ == "__main__":
    main()
