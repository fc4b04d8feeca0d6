"""Command line for spark-submit: one stage of a registration run, or all of them in order.

    spark-submit --py-files aidlake.zip run_stage.py load --csv /landing/registrations --out /warehouse/aid
    spark-submit --py-files aidlake.zip run_stage.py all --csv /landing/registrations --out /warehouse/aid
    spark-submit --py-files aidlake.zip run_stage.py rerun --registrations /warehouse/registrations \\
        --csv /landing/registrations --out /warehouse/aid

``rerun`` adds files that arrived since the last time to stored registrations and renews all outputs.
"""

from __future__ import annotations

import argparse

from aidlake.plans import reruns, stages
from aidlake.session import build_session


def main(args: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run registration stages.")
    parser.add_argument("stage", choices=[*stages.STAGES, "all", "rerun"])
    parser.add_argument("--out", required=True, help="folder of all stored outputs")
    parser.add_argument("--csv", nargs="+", help="delivered files or folders; for load, all and rerun")
    parser.add_argument("--registrations", help="stored Parquet registrations; for rerun")
    given = parser.parse_args(args)
    if given.stage in ("load", "all", "rerun") and not given.csv:
        parser.error(f"{given.stage} needs --csv")
    if given.stage == "rerun" and not given.registrations:
        parser.error("rerun needs --registrations")
    spark = build_session()
    if given.stage == "all":
        stages.full_run(spark, given.csv, given.out).show()
    elif given.stage == "rerun":
        reruns.rerun(spark, spark.read.parquet(given.registrations), given.csv, given.out).show()
    else:
        print(given.stage, stages.run_stage(spark, given.stage, given.out, given.csv or ()), "rows")


if __name__ == "__main__":
    main()
