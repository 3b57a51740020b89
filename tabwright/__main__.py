"""Command-line entry point: predict survival from a folder containing ``train.csv`` and ``test.csv``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from tabwright.plans.end_to_end import RunSettings, predict_from_csv, predict_from_lines
from tabwright.plans.ingest import read_csv_folder_lines
from tabwright.plans.passengers import FINAL_MODEL, GRIDS
from tabwright.session import build_session

BEST_MODEL = "best"


def main(argv: Sequence[str] | None = None) -> None:
    """Run all stages, or those that an earlier run into the same output folder left unfinished."""
    parser = argparse.ArgumentParser(prog="tabwright", description=main.__doc__)
    parser.add_argument(
        "input",
        help="folder with train.csv and test.csv, as files or folders of part files",
    )
    parser.add_argument(
        "output", help="folder for the reports, the model and the predictions"
    )
    parser.add_argument(
        "--final-model",
        choices=[*GRIDS, BEST_MODEL],
        default=FINAL_MODEL,
        help=f"the tuned model that predicts; '{BEST_MODEL}' goes by holdout accuracy (default: %(default)s)",
    )
    parser.add_argument(
        "--line-by-line",
        action="store_true",
        help="for hand-edited files in the standard column order: a stray quote then spoils only its own line",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabwright").setLevel(logging.INFO)
    settings = RunSettings(
        final_model=None if args.final_model == BEST_MODEL else args.final_model
    )
    spark = build_session(args.master)
    output = args.output.rstrip("/")
    if args.line_by_line:
        predictions = predict_from_lines(
            read_csv_folder_lines(spark, args.input), output, settings
        )
    else:
        predictions = predict_from_csv(spark, args.input, output, settings)
    print(f"Wrote {predictions.count()} predictions to {output}/prediction/submission")


if __name__ == "__main__":
    main()
