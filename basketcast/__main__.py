"""Run one job from the command line and write its result as Parquet.

    python -m basketcast operations.forecast_next_week /data/weekly /out/forecast

The job is named as ``<module>.<function>`` under ``basketcast.plans``; it is
called with the session and the data folder, and its DataFrame is written to
the output folder, which must not exist yet.
"""

from __future__ import annotations

import argparse
import importlib

from basketcast.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="basketcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job as <module>.<function>, e.g. operations.drift_check")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("output", help="folder to write the result to (must not exist)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    module_name, _, func_name = args.job.rpartition(".")
    module = importlib.import_module(f"basketcast.plans.{module_name}")
    job = getattr(module, func_name)
    spark = build_session(args.master)
    job(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
