"""Command-line interface that exposes each job as a subcommand and its parameters as options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from callfirst.jobs import (
    features,
    ingest,
    model_choice,
    reports,
    requests,
    retraining,
    scoring,
    studies,
    training,
)
from callfirst.plans.scratch import short_lived_stages
from callfirst.queries.catalog import run_query
from callfirst.streaming.events import (
    stream_event_log,
    stream_features,
    stream_sessions,
)
from callfirst.streaming.quality import stream_quality
from callfirst.streaming.requests import stream_answers, stream_latest_records

Job = Callable[..., DataFrame]

_DESCRIPTION = "Rank sales leads on Spark."

JOBS: tuple[Job, ...] = (
    ingest.ingest_leads,
    ingest.ingest_events,
    ingest.upsert_leads,
    ingest.append_events,
    reports.write_profile,
    reports.write_drift_report,
    features.freeze_vocabulary,
    features.encode_contexts,
    features.build_event_features,
    features.build_business_features,
    features.build_model_input,
    features.build_features_from_files,
    features.refresh_event_features,
    features.write_folds,
    training.select_features,
    training.tune_settings,
    training.train_bundle,
    training.run_experiment,
    model_choice.tune_regularisation,
    model_choice.choose_members,
    model_choice.audit_experiment,
    retraining.apply_deliveries,
    retraining.retrain,
    studies.ablate_features,
    studies.sweep_thresholds,
    scoring.score_leads,
    scoring.publish_queues,
    reports.check_score_file,
    requests.screen_requests,
    requests.screen_records,
    requests.align_requests,
    requests.answer_requests,
    requests.smoke_check,
    stream_event_log,
    stream_features,
    stream_sessions,
    stream_quality,
    stream_latest_records,
    stream_answers,
    run_query,
)


def build_parser(
    jobs: Sequence[Job] = JOBS, purpose: str = _DESCRIPTION
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="callfirst", description=purpose)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{_to_kebab_case(parameter.name)}", **_argument_options(parameter)
            )
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="print this many rows of the result",
        )
    return parser


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _argument_options(parameter: inspect.Parameter) -> dict:
    arg_type = parameter.annotation
    default = parameter.default
    if arg_type is bool:
        return {"action": "store_true"}
    options = (
        {"required": True}
        if default is parameter.empty
        else {"default": default, "help": f"default: {default!r}"}
    )
    if typing.get_origin(arg_type) is Sequence:
        options["nargs"] = "+"
    # Unwrap ``Sequence[T]`` and ``T | None`` so that each value is parsed as ``T``.
    arg_type, *_ = typing.get_args(arg_type) or [arg_type]
    return options | {"type": date.fromisoformat if arg_type is date else arg_type}


def main(
    argv: Sequence[str] | None = None,
    jobs: Sequence[Job] = JOBS,
    purpose: str = _DESCRIPTION,
) -> None:
    """Run one job. The master and other Spark settings come from ``spark-submit`` or its defaults."""
    options = vars(build_parser(jobs, purpose).parse_args(argv))
    job = options.pop("job")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("callfirst").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(
        f"callfirst {_to_kebab_case(job.__name__)}"
    ).getOrCreate()
    with short_lived_stages(spark):
        result_df = job(spark, **options)
        if num_rows:
            result_df.show(num_rows)
