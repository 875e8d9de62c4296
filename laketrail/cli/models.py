"""Commands that train the denial model and score events with it."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from laketrail.cli import options
from laketrail.plans.security.risk import DenialRiskModel, with_outcome
from laketrail.sources.snapshots import read_folder


def register(subparsers: options.Commands) -> None:
    """Register the model training and scoring subcommands."""
    parser = options.add_command(subparsers, train_denial_model)
    parser.add_argument(
        "--input", required=True, help="folder of the events to learn from"
    )
    parser.add_argument("--model", required=True, help="new folder for the model")

    parser = options.add_command(subparsers, score_denials)
    parser.add_argument("--input", required=True, help="folder of the events to score")
    parser.add_argument("--model", required=True, help="folder of a trained model")
    parser.add_argument(
        "--output", required=True, help="new folder for the scored events"
    )


def train_denial_model(spark: SparkSession, args: Namespace) -> None:
    """Train a model on historical events to predict the probability that an access is denied."""
    DenialRiskModel.fit(with_outcome(read_folder(spark, args.input))).save(args.model)


def score_denials(spark: SparkSession, args: Namespace) -> None:
    """Score events with their predicted denial probability."""
    model = DenialRiskModel.load(spark, args.model)
    model.transform(read_folder(spark, args.input)).write.parquet(args.output)
