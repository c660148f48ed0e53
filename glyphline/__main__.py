"""Run one job from the command line.

    python -m glyphline <job> <data_dir> [--out FOLDER] [--show N] [--master URL]
    spark-submit --py-files glyphline.zip glyphline/__main__.py <job> <data_dir> --out FOLDER

``job`` is a job name such as ``checkpoint_sweep`` or ``run_summary``
(``--list`` prints them all). With ``--out`` the result is written as
Parquet; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from glyphline.plans import (datasets, features, image_files, readings, recognition, scored_frames, sidecar,
                             stored_networks, text_training, training)
from glyphline.streaming import files_stream, recognition_stream

_MODULES = [image_files, datasets, sidecar, features, training, scored_frames, readings, stored_networks, text_training,
            recognition, recognition_stream, files_stream]


def jobs() -> dict:
    """Every public job function taking ``(spark, data_dir)`` first."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and all(
                    p.default is not inspect.Parameter.empty for p in
                    list(inspect.signature(fn).parameters.values())[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run, or list, a job."""
    parser = argparse.ArgumentParser(prog="glyphline", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            print(f"{name:32s} {(inspect.getdoc(available[name]) or '').splitlines()[0]}")
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; use --list")
    from glyphline.session import build_session
    spark = build_session(args.master)
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
