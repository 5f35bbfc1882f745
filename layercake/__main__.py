"""Run one job from the command line and show (or save) its result.

    python -m layercake JOB SOURCE_DIR [--show N] [--out PATH] [--root PATH]
    python -m layercake --list
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from layercake import jobs


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters.values())
        runs = [p.name for p in params if p.default is p.empty] == ["spark", "source_dir"]
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and runs:
            names.append(name)
    return sorted(names)


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m layercake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("source_dir", nargs="?", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this path instead of printing it")
    parser.add_argument("--root", help="keep the job's tables here and go on from what an earlier run left")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args()
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names() or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing SOURCE_DIR; see --list")
    job = getattr(jobs, args.job)
    if args.root and "root" not in inspect.signature(job).parameters:
        parser.error(f"{args.job} keeps no tables between runs, so it takes no --root")
    spark = SparkSession.builder.appName(f"layercake-{args.job}").getOrCreate()
    df = job(spark, args.source_dir, **({"root": args.root} if args.root else {}))
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
