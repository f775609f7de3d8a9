"""Run one job from the command line.

    python -m quarry retail.sales_by_product /data/tables
    python -m quarry airfoil.airfoil_noise_model_job /data/tables --output /data/out/noise_job

The job is named as ``<module>.<function>`` within ``quarry.plans``. Without
``--output`` the first rows are shown; with it the full result is written
as Parquet (the path must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib

from quarry.session import build_session

JOB_MODULES = ["retail", "merchandise", "airfoil", "mileage", "diabetes", "segmentation"]


def resolve(name: str):
    module_name, _, function_name = name.partition(".")
    if module_name not in JOB_MODULES or not function_name:
        raise SystemExit(f"job must be <module>.<function> with module one of {JOB_MODULES}")
    module = importlib.import_module(f"quarry.plans.{module_name}")
    job = getattr(module, function_name, None)
    if job is None or function_name.startswith("_"):
        raise SystemExit(f"no job named {name}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function>, e.g. retail.sales_by_product")
    parser.add_argument("data_dir", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    spark = build_session(args.master, app_name=f"quarry {args.job}")
    result = job(spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
