"""Command-line interface. Each job in ``JOBS`` is a subcommand, and its function parameters are the options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any, get_args, get_origin

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from threshfold.jobs import (
    automl,
    churn,
    corpus,
    experiments,
    explanations,
    faces,
    features,
    housing,
    networks,
    optimizers,
    passengers,
    pictures,
    prices,
    rankers,
    recommendations,
    reviews,
    snapshots,
    specimens,
)
from threshfold.session import build_session
from threshfold.sources import files
from threshfold.sources.csv import read_csv
from threshfold.sources.runs import Run
from threshfold.streaming.drift import monitor_drift
from threshfold.streaming.experiments import monitor_experiments
from threshfold.streaming.scoring import answer_requests

logger = logging.getLogger(__name__)

JOBS = (
    snapshots.ingest_snapshots,
    snapshots.profile_table,
    snapshots.compare_snapshots,
    specimens.select_classifier,
    specimens.cross_validate_specimens,
    specimens.score_specimens,
    specimens.explain_classifier,
    explanations.explain_trees,
    explanations.explain_trees_against,
    features.fit_features,
    features.apply_features,
    optimizers.compare_optimizers,
    passengers.benchmark_survival,
    housing.load_listings,
    housing.learn_price_intervals,
    pictures.prepare_image_folder,
    pictures.train_image_network,
    pictures.diagnose_pictures,
    pictures.prepare_diffusion_examples,
    reviews.train_sentiment,
    churn.fit_churn_model,
    churn.plan_retention_campaign,
    prices.load_price_delivery,
    prices.export_price_history,
    prices.backtest_forecasts,
    faces.enrol_faces,
    faces.recognize_faces,
    faces.enrol_pictures,
    faces.recognize_pictures,
    faces.benchmark_faces,
    recommendations.recommend,
    rankers.train_ranker,
    rankers.rerank_candidates,
    networks.score_texts,
    networks.embed_ids,
    automl.search_models,
    corpus.train_tokenizer,
    corpus.prepare_corpus,
    experiments.report_experiments,
    experiments.report_variants,
    answer_requests,
    monitor_drift,
    monitor_experiments,
)


def build_parser(jobs: Sequence[Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(prog="threshfold")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=summary, description=description
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is not SparkSession:
                subparser.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    **_build_argument_kwargs(parameter)
                )
    return parser


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    annotation = parameter.annotation
    is_required = parameter.default is parameter.empty
    kwargs = (
        {"required": True}
        if is_required
        else {"default": parameter.default, "help": "default: %(default)s"}
    )
    if annotation is DataFrame:
        return kwargs | {
            "metavar": "PATH",
            "help": "Parquet, or CSV if the path ends in .csv",
        }
    if annotation is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Mapping:
        return kwargs | {
            "nargs": "+",
            "metavar": "NAME=VALUE",
            "type": lambda pair: pair.split("=", 1),
        }
    if get_origin(annotation) is Sequence:
        return kwargs | {"nargs": "*"}
    return kwargs | {"type": next(iter(get_args(annotation)), annotation)}


def _run_job(job: Callable, spark: SparkSession, options: Mapping[str, Any]) -> Any:
    def resolve_argument(parameter: inspect.Parameter) -> Any:
        if parameter.annotation is SparkSession:
            return spark
        value = options[parameter.name]
        if parameter.annotation is DataFrame:
            is_csv = value.endswith(".csv")
            return (
                read_csv(spark, value, typed=True)
                if is_csv
                else spark.read.parquet(files.require_path(spark, value))
            )
        return dict(value) if get_origin(parameter.annotation) is Mapping else value

    return job(*map(resolve_argument, inspect.signature(job).parameters.values()))


def main(argv: Sequence[str] | None = None, jobs: Sequence[Callable] = JOBS) -> int:
    """Run the selected job and print its run directory, if any. Return 0 on success or 1 if the job fails."""
    options = vars(build_parser(jobs).parse_args(argv))
    try:
        result = _run_job(
            options["job"], SparkSession.getActiveSession() or build_session(), options
        )
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
    except (OSError, ValueError, PySparkException) as error:
        logger.error("%s failed: %s", options["job"].__name__, error)
        return 1
    if isinstance(result, Run):
        print(result.folder)
    return 0
