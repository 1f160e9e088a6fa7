"""Command line: run the landing, cleaning and enrichment stages over raw files.

    spark-submit --py-files paddock.zip paddock/__main__.py \\
        --events 'landing/events/*.json' --countries 'landing/countries/*.csv' \\
        --out layers/2026-10-31 --stages raw,clean,enrich

No --stages means all three. The run prints the rows written per dataset and the
data-quality counters as one JSON object.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from paddock.plans.jobs import STAGES, run_files
from paddock.session import ensure_checkpoint_dir, ship_package


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="paddock", description=__doc__.splitlines()[0])
    parser.add_argument("--events", required=True, help="glob of JSON Lines event files")
    parser.add_argument("--countries", required=True, help="glob of country profile CSV files")
    parser.add_argument("--out", required=True, help="folder that receives one subfolder per layer")
    parser.add_argument("--stages", default="", help=f"comma-separated subset of {','.join(STAGES)}")
    args = parser.parse_args(argv)
    stages = [s for s in args.stages.split(",") if s]
    spark = SparkSession.builder.appName("paddock").getOrCreate()
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    report = run_files(spark, args.events, args.countries, args.out, stages)
    summary = {"rows": report.rows, "counters": report.counters, "paths": report.paths}
    print(json.dumps(summary))
    return summary


if __name__ == "__main__":
    main()
