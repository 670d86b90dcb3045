"""Command line: ``python -m bylines --input ARTICLES --output PROFILES``.

Runs the profile job (see :mod:`bylines.plans.job`) on a new or existing
Spark session.  Submit it with ``spark-submit -m bylines`` or run it with a
local PySpark installation.
"""

from __future__ import annotations

import argparse

from bylines.plans.job import run_profile_job
from bylines.plans.profiles import PROFILE_METRICS
from bylines.session import build_session
from bylines.sources.sinks import WRITE_MODES


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bylines", description=__doc__)
    parser.add_argument("--input", nargs="+",
                        help="article table(s); several are combined (for example an archive); "
                             "left out for a source that its options address")
    parser.add_argument("--output", help="profile table (path); left out for a target that its options address")
    parser.add_argument("--mode", default="overwrite", choices=WRITE_MODES)
    parser.add_argument("--n", type=int, default=5, help="latest texts kept per author")
    parser.add_argument("--metrics", default=None,
                        help="comma-separated subset of: " + ",".join(PROFILE_METRICS))
    parser.add_argument("--input-format", default="parquet")
    parser.add_argument("--input-option", action="append", default=[], metavar="KEY=VALUE",
                        help="option of the input format; may be repeated")
    parser.add_argument("--input-schema", default=None,
                        help="DDL of the stored article columns, declared up front")
    parser.add_argument("--output-format", default="parquet")
    parser.add_argument("--output-option", action="append", default=[], metavar="KEY=VALUE",
                        help="option of the output format; may be repeated")
    parser.add_argument("--store", default=None,
                        help="current profile store when writing a new version elsewhere")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if not args.input and not args.input_option:
        parser.error("name the articles with --input or --input-option")
    if not args.output and not args.output_option:
        parser.error("name the target with --output or --output-option")
    if any("=" not in option for option in args.input_option + args.output_option):
        parser.error("--input-option and --output-option take KEY=VALUE")

    spark = build_session("bylines-profiles", master=args.master)
    metrics = args.metrics.split(",") if args.metrics else None
    inputs = args.input[0] if args.input and len(args.input) == 1 else args.input
    options = dict(option.split("=", 1) for option in args.input_option)
    output_options = dict(option.split("=", 1) for option in args.output_option)
    result = run_profile_job(spark, inputs, args.output, args.mode, args.n,
                             metrics=metrics, input_format=args.input_format,
                             input_schema=args.input_schema, input_options=options,
                             output_format=args.output_format, output_options=output_options,
                             store_path=args.store)
    print(f"profiles: {result.output_path or args.output_option}\nquarantine: {result.quarantine_path}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
