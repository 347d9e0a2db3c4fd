"""Command line: run one job over a data folder and write its result.

    python -m cartwise recommend /data/cartwise /out/recommend
    python -m cartwise --list

The session comes from ``spark-submit`` / the environment when present; in a
plain Python process a local session with the recommended settings is built.
"""

from __future__ import annotations

import argparse
import inspect

from cartwise.plans import (
    business,
    demand,
    evaluation,
    features,
    leak_free,
    maintenance,
    model_impact,
    models,
    monitoring,
    new_restaurants,
    scoring,
    semantic,
    serving,
    towers,
    training,
)
from cartwise.streaming import jobs as streaming
from cartwise.streaming import live_carts, order_features

MODULES = [serving, features, training, leak_free, models, towers, evaluation, business, monitoring, new_restaurants, demand,
           model_impact, semantic, scoring, maintenance, streaming, live_carts, order_features]


def available_jobs() -> dict:
    jobs = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if not inspect.isfunction(fn) or fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters.values())
            optional = all(p.default is not p.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and optional and signature.return_annotation == "DataFrame":
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartwise", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(name)
        return
    from pyspark.sql import SparkSession

    from cartwise.session import build_session

    spark = SparkSession.getActiveSession() or build_session()
    result = jobs[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
