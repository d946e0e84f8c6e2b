"""Run one job from the command line and show or write its result.

    python -m tessera retail.retail_rule_report /data/tables --show 20
    python -m tessera applications.top_channels /data/tables --param k=5 --out /data/out/top --format json

``job`` names a function in ``tessera.plans`` as ``<module>.<function>``; each
``--param name=value`` is passed to it (values are read as JSON when they
parse, else as text). Under ``spark-submit`` the session comes from the
submission; ``--master`` starts a tuned local session instead.
"""

from __future__ import annotations

import argparse
import importlib
import json

from pyspark.sql import SparkSession

from tessera.session import build_session


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> in tessera.plans, e.g. retail.retail_rule_report")
    parser.add_argument("data_dir", help="folder holding one Parquet dataset per input table")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format for --out")
    parser.add_argument("--master", help="start a local session, e.g. local[*]")
    args = parser.parse_args(argv)

    module_name, func_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"tessera.plans.{module_name}"), func_name)
    params = {name: _value(value) for name, value in (p.split("=", 1) for p in args.param)}
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    result = job(spark, args.data_dir, **params)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
