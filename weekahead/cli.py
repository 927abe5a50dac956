"""Command-line interface. Arguments and help text come from each job's signature and docstring."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from weekahead.errors import WeekaheadError
from weekahead.ml.presets import NAMED_CLASSIFIERS
from weekahead.ml.training import Classifier
from weekahead.plans.backtest import backtest_panel, run_backtest
from weekahead.plans.downloads import load_downloads
from weekahead.plans.panel import build_panel
from weekahead.plans.publish import publish_rankings
from weekahead.plans.refresh import (
    adjust_history,
    merge_feed,
    refresh_features,
    refresh_labels,
)
from weekahead.plans.routine import run_week
from weekahead.plans.scoring import score_week
from weekahead.plans.study import StudyPlan, run_study, tune_settings
from weekahead.plans.weekly_table import build_weekly
from weekahead.queries.catalog import QUERIES
from weekahead.session import build_session
from weekahead.sources.tables import read_table, table_path, write_table
from weekahead.streaming import bars, members, scores
from weekahead.streaming.runner import TriggerConfig


def run_query(
    spark: SparkSession, name: Literal[*QUERIES], data_dir: str, *, output_dir: str = ""
) -> DataFrame:
    """Run a catalog query on a data directory, optionally writing the result as Parquet."""
    result_df = QUERIES[name](spark, data_dir)
    if not output_dir:
        return result_df
    write_table(result_df, table_path(output_dir, name))
    return read_table(spark, table_path(output_dir, name), result_df.schema)


COMMANDS = {
    "run": run_week,
    "panel": build_panel,
    "weekly-table": build_weekly,
    "score": score_week,
    "backtest": run_backtest,
    "backtest-panel": backtest_panel,
    "study": run_study,
    "tune": tune_settings,
    "load-files": load_downloads,
    "merge-feed": merge_feed,
    "adjust-history": adjust_history,
    "refresh-features": refresh_features,
    "refresh-labels": refresh_labels,
    "publish": publish_rankings,
    "follow-bars": bars.follow_bars,
    "follow-feed-health": bars.follow_feed_health,
    "follow-week-returns": bars.follow_week_returns,
    "follow-macd": bars.follow_macd,
    "follow-watchlist": bars.follow_watchlist,
    "follow-members": members.follow_members,
    "follow-top-pick": scores.follow_top_pick,
    "follow-scores": scores.follow_scores,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="weekahead")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    flag = "--" + parameter.name.replace("_", "-")
    if get_origin(annotation) is Literal:
        parse_options = {"choices": get_args(annotation)}
    else:
        parse_options = {
            "type": date.fromisoformat if annotation is date else annotation
        }

    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, metavar=parameter.name, **parse_options)
    elif annotation is TriggerConfig:
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all that are waiting"
        )
        parser.add_argument(
            "--interval", help='keep running, looking every "5 minutes" or so'
        )
    elif annotation is Classifier:
        parser.add_argument(flag, choices=NAMED_CLASSIFIERS, default=argparse.SUPPRESS)
    elif annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif annotation is not StudyPlan:
        default = date.today() if parameter.name == "run_date" else parameter.default
        parser.add_argument(
            flag, default=default, help="default: %(default)s", **parse_options
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = vars(build_parser().parse_args(argv))
    job = COMMANDS[arguments.pop("command")]
    n_rows_to_show = arguments.pop("show")
    if "interval" in arguments:
        arguments["pace"] = TriggerConfig(
            arguments.pop("files_per_batch"), arguments.pop("interval")
        )
    if "classifier" in arguments:
        arguments["classifier"] = NAMED_CLASSIFIERS[arguments["classifier"]]

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("weekahead").setLevel(logging.INFO)
    try:
        result_df = job(SparkSession.getActiveSession() or build_session(), **arguments)
    except WeekaheadError as error:
        print(f"weekahead: {error}", file=sys.stderr)
        return 1
    if n_rows_to_show:
        result_df.show(n_rows_to_show, truncate=False)
    return 0
