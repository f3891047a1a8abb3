"""Command line: run one job over a data root.

    python -m clickpulse enrich_events /data/shop --out /shared/clickpulse
    python -m clickpulse revenue_by_device /data/shop --show 20

The session comes from ``SparkSession.builder.getOrCreate()``, so the
cluster settings of ``spark-submit`` or ``spark-defaults.conf`` apply; the
jobs' own settings (UTC, adaptive execution) are added on top. With
``--save PATH`` the job's result is written as Parquet; otherwise the first
rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickpulse.plans import end_to_end, enrichment, quality, sales, serving, sessions, stored, views, wire
from clickpulse.session import configure
from clickpulse.streaming import jobs as streaming, topics

MODULES = (enrichment, serving, stored, quality, wire, end_to_end, views, sessions, sales, streaming, topics)

# Builders that return something other than a finished result.
NOT_JOBS = {"enrichment_stream", "register_views"}


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of the job modules callable as ``fn(spark, root)``."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or name in NOT_JOBS or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] != ["spark", "root"]:
                continue
            if all(p.default is not inspect.Parameter.empty for p in params[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    jobs = catalog()
    parser = argparse.ArgumentParser(prog="clickpulse", description="Run one clickpulse job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("root", help="folder holding the landed tables")
    parser.add_argument("--out", help="folder for the job's own tables (default: spark.checkpoint.dir)")
    parser.add_argument("--from-ms", type=int, dest="from_ms", help="range start for panels, epoch ms")
    parser.add_argument("--save", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not saving")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"clickpulse-{args.job}").getOrCreate())
    fn = jobs[args.job]
    accepted = inspect.signature(fn).parameters
    kwargs = {k: v for k, v in (("out", args.out), ("from_ms", args.from_ms)) if v is not None and k in accepted}
    result = fn(spark, args.root, **kwargs)
    if args.save:
        result.write.mode("overwrite").parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0
