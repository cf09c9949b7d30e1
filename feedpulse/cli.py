"""Command line: run one job over a data folder.

    spark-submit -m feedpulse.cli user_day_daily_load /data/app --as-of "2025-03-30 14:50:00"
    python -m feedpulse.cli weekly_trends /data/app --output /data/out/weekly_trends

Jobs that store their own tables do so below ``spark.checkpoint.dir``; with
``--output`` the returned rows are also written there as Parquet.  Without it
the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from feedpulse.plans import alerts, audience, ingest, logs, outbox, report, stored, user_day, users
from feedpulse.session import build_session
from feedpulse.streaming import daily as stream_daily
from feedpulse.streaming import ingest as stream_ingest
from feedpulse.streaming import intraday as stream_intraday

_MODULES = [user_day, users, report, audience, alerts, stored, ingest, logs, outbox, stream_daily, stream_ingest, stream_intraday]


def jobs() -> dict:
    """Every public job function of the plans and streaming modules, by name: those
    taking (spark, data_dir, and what has a default) and returning a DataFrame."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            returns = signature.return_annotation
            needed = [p.name for p in signature.parameters.values() if p.default is p.empty]
            if needed == ["spark", "data_dir"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="feedpulse", description="Run one feedpulse job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding the app's Parquet tables")
    parser.add_argument("--as-of", help="run instant, e.g. '2025-03-30 14:50:00'")
    parser.add_argument("--start", help="range start (instant or date, by job)")
    parser.add_argument("--end", help="range end (instant or date, by job)")
    parser.add_argument("--output", help="write the returned rows here as Parquet")
    args = parser.parse_args(argv)

    fn = available[args.job]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    for flag, names in ((args.start, ("start", "first_day")), (args.end, ("end", "last_day"))):
        for name in names:
            if flag and name in params:
                kwargs[name] = flag
    spark = build_session()
    result = fn(spark, args.data_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
