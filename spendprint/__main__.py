"""CLI entry point: ``python -m spendprint --business B --consumer C --output DIR [--step STEP]``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from spendprint.plans.steps import ALL_STEPS, INSPECTION, STEPS, Run, run_steps
from spendprint.session import build_session
from spendprint.settings import BoostingSettings, TrainingSettings


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected pipeline step, or all steps by default."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    logging.getLogger("spendprint").setLevel(logging.INFO)

    boosting = BoostingSettings(
        **{field.name: getattr(args, field.name) for field in fields(BoostingSettings)}
    )
    training = TrainingSettings(boosting, folds=args.folds, patience=args.patience)
    run = Run(
        args.output,
        args.business,
        args.consumer,
        training=training,
        explained_cards=args.sample,
    )
    outputs = run_steps(build_session(), run, args.step)
    if args.step == "inspect":
        outputs.read(INSPECTION).orderBy("section", "place").show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spendprint",
        description="Profile cards, train the business-use classifier and explain it.",
        formatter_class=argparse.ArgumentDefaultsHelpFormatter,
    )
    parser.add_argument(
        "--output", required=True, help="folder in which the steps keep their results"
    )
    parser.add_argument("--business", help="Parquet payments of business cards")
    parser.add_argument("--consumer", help="Parquet payments of consumer cards")
    parser.add_argument(
        "--step", choices=[ALL_STEPS, *STEPS], default=ALL_STEPS, help="what to run"
    )
    parser.add_argument(
        "--sample", type=int, default=Run.explained_cards, help="cards to explain"
    )
    parser.add_argument(
        "--folds",
        type=int,
        default=TrainingSettings.folds,
        help="cross-validation folds",
    )
    parser.add_argument(
        "--patience",
        type=int,
        default=TrainingSettings.patience,
        help="for early stopping",
    )
    boosting = parser.add_argument_group("boosting")
    for field in fields(BoostingSettings):
        words = field.name.split("_")
        boosting.add_argument(
            f"--{'-'.join(words)}",
            type=field.type,
            default=field.default,
            help=" ".join(words),
        )
    return parser


if __name__ == "__main__":
    main()
