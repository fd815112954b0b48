"""Run one job from the command line.

    python -m fleetcost waste.gpu_waste_summary /data/trace
    python -m fleetcost cost.waste_cost /data/trace --out /data/gold/waste_cost

The job is named as ``<plans module>.<function>``; it runs on a session
built by :func:`fleetcost.session.build_session` and its result is shown,
or written as zstd Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import importlib


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="python -m fleetcost", description=__doc__.split("\n\n")[0])
    ap.add_argument("job", help="<plans module>.<function>, e.g. waste.gpu_waste_summary")
    ap.add_argument("folder", help="folder holding the <table>.parquet tables")
    ap.add_argument("--out", help="write the result here as Parquet instead of showing it")
    ap.add_argument("--master", help="Spark master, e.g. local[8]; default: the environment's")
    ap.add_argument("--rows", type=int, default=50, help="rows to show")
    args = ap.parse_args(argv)

    module, _, func = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"fleetcost.plans.{module}"), func)

    from fleetcost.session import build_session

    spark = build_session(args.master)
    df = job(spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").option("compression", "zstd").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
