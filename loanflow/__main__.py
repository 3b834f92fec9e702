"""Run one job over a folder of tables.

    python -m loanflow list
    python -m loanflow run state_loan_totals /data/tables [--out /data/results/state_totals] [--rows 20]

Without ``--out`` the first rows are shown; with it the whole result is
written as Parquet to a folder that must not exist yet.  The session reads
its master and ``spark.checkpoint.dir`` from the usual Spark configuration
(spark-submit, ``SPARK_CONF_DIR``).
"""

from __future__ import annotations

import argparse

from .jobs import GROUPS, JOBS
from .session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="loanflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("folder", help="folder holding the tables as {name}.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--master", default=None, help="Spark master (default: from the Spark configuration)")
    args = parser.parse_args(argv)
    if args.command == "list":
        for group, names in GROUPS.items():
            print(f"{group}:")
            for name in names:
                doc = (JOBS[name].__doc__ or "").strip().splitlines()[0] if JOBS[name].__doc__ else ""
                print(f"  {name:40s} {doc}")
        return
    spark = build_session(args.master, app_name=f"loanflow-{args.job}")
    result = JOBS[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
