"""Run one named job from the command line.

    python -m martlane JOB SOURCE_DIR [name=value ...] [--out PATH] [--show N]

``JOB`` is a function of ``martlane.jobs`` (for example ``refresh_marts``);
``name=value`` pairs are passed as keyword parameters (``start=2024-11-01``).
With ``--out`` the result is written as Parquet, otherwise ``--show`` rows are
printed. The session comes from ``spark-submit`` or the defaults of
``martlane.runtime.build_session``.
"""

from __future__ import annotations

import argparse
import inspect

from martlane import jobs
from martlane.runtime import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] in (["spark", "source_dir"], ["spark", "csv_dir"])
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m martlane", description="Run a warehouse job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder of raw tables (CSV folders for ingest_warehouse)")
    parser.add_argument("params", nargs="*", help="name=value keyword parameters")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.params)
    for name, value in params.items():
        if value.isdigit():
            params[name] = int(value)
    spark = build_session(app_name=f"martlane-{args.job}")
    result = getattr(jobs, args.job)(spark, args.source_dir, **params)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
