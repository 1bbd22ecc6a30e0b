"""Run one job from the command line (for example under spark-submit).

    spark-submit -m cdplake event_report s3://bucket/cdp/inputs --output s3://bucket/reports/daily
    python -m cdplake tag_report /data/inputs trait_id=0042 --show 20

Parameters after the data folder are ``name=value`` pairs passed to the job.
A value takes the type of the parameter's default: whole numbers where the
default is a number, comma lists where it is a tuple, text otherwise (so a
trait id such as ``0042`` stays text).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from cdplake import JOBS, job
from cdplake.session import tune


def _value(text: str, default):
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, float):
        return float(text)
    if isinstance(default, (tuple, list)) or (default is None and "," in text):
        return tuple(text.split(","))
    return text


def main(argv=None) -> None:
    names = sorted(n for ns in JOBS.values() for n in ns)
    p = argparse.ArgumentParser(prog="cdplake", description="Run a cdplake job.")
    p.add_argument("job", choices=names)
    p.add_argument("data_dir", help="folder holding the stored inputs")
    p.add_argument("params", nargs="*", help="job parameters as name=value")
    p.add_argument("--output", help="write the result here as Parquet")
    p.add_argument("--show", type=int, default=0, help="print this many result rows")
    p.add_argument("--shuffle-partitions", type=int, default=None)
    args = p.parse_args(argv)
    spark = tune(SparkSession.builder.appName(f"cdplake-{args.job}").getOrCreate(), args.shuffle_partitions)
    fn = job(args.job)
    defaults = {k: v.default for k, v in inspect.signature(fn).parameters.items()}
    params = dict(kv.split("=", 1) for kv in args.params)
    unknown = set(params) - set(defaults)
    if unknown:
        p.error(f"{args.job} has no parameter {sorted(unknown)}")
    result = fn(spark, args.data_dir, **{k: _value(v, defaults[k]) for k, v in params.items()})
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
