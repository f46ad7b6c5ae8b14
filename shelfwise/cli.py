"""Command-line interface: python -m shelfwise STEP --output FOLDER [options]."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from shelfwise.cluster import session_builder
from shelfwise.operators.lookups import DEFAULT_TOP_N, recommend_for_user
from shelfwise.operators.reports import registry_listing
from shelfwise.operators.runs import MODES, WITHOUT_WORKER, mode_kpis, stage_timings
from shelfwise.plans.audit import audit_project
from shelfwise.plans.history import model_registry, track_models
from shelfwise.plans.project import RAW, SOURCES, Project
from shelfwise.plans.recommender import read_listed_readers, read_recommendations
from shelfwise.plans.reporting import artifact_status
from shelfwise.plans.sentiment import predict_sentiment
from shelfwise.plans.steps import STEPS, run_step
from shelfwise.plans.training import read_comparison_entries, read_run_records
from shelfwise.settings import Settings, with_overrides

_INSPECTION_COMMANDS = {
    "status": "show which outputs exist and their sizes",
    "audit": "check that the stored outputs are whole and agree with each other",
    "models": "list the model registry",
    "track": "log the settings and metrics of newly registered models, and show all",
    "runs": "show the key figures of each mode's last successful run",
    "stages": "show where the time of those runs went",
    "comparison": "show the deltas, warnings and errors of the stored comparison",
    "readers": "list the readers who have a stored list",
    "predict": "score --text with the best stored sentiment model",
    "recommend": "show the stored list of --user",
}
_CLEANING_FLAGS = ("sample_fraction", "max_rows", "output_files")


def _build_parser() -> argparse.ArgumentParser:
    commands = STEPS | _INSPECTION_COMMANDS
    parser = argparse.ArgumentParser(
        prog="shelfwise",
        description="Clean and profile book reviews, and train sentiment and recommender models.",
        epilog="steps:\n"
        + "\n".join(f"  {name:26}{text}" for name, text in commands.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("step", choices=commands, metavar="STEP")
    add("--output", required=True, help="folder that holds all outputs")
    add("--reviews", help="raw review export: Parquet, or CSV if the path ends in .csv")
    add(
        "--stop-words",
        help="Parquet table of stop_word (default: Spark's English list)",
    )
    add("--lemma-forms", help="Parquet table of word_form and lemma (default: none)")
    add("--settings", type=Path, help="local JSON file that overrides default settings")
    add("--source", choices=SOURCES, default=RAW, help="what eda and preprocess read")
    add("--mode", choices=MODES, default=WITHOUT_WORKER, help="training mode")
    add(
        "--allow-training",
        action="store_true",
        help="required by every step that trains",
    )
    add(
        "--reuse-cleaned",
        action="store_true",
        help="let with_worker skip the cleaning job",
    )
    add("--sample-fraction", type=float, help="keep this share of the valid reviews")
    add("--max-rows", type=int, help="keep the first so many valid reviews")
    add("--output-files", type=int, help="number of files of the cleaned table")
    add("--text", help="review text, for predict")
    add("--user", help="reader id, for recommend")
    add(
        "--top-n",
        type=int,
        default=DEFAULT_TOP_N,
        help="entries to show, for recommend",
    )
    add("--rows", type=int, default=20, help="rows of a table to print")
    return parser


def _load_settings(args: argparse.Namespace) -> Settings:
    file_overrides = json.loads(args.settings.read_text()) if args.settings else {}
    flags = {name: getattr(args, name) for name in _CLEANING_FLAGS}
    cli_overrides = {name: value for name, value in flags.items() if value is not None}
    return with_overrides(
        with_overrides(Settings(), file_overrides), {"cleaning": cli_overrides}
    )


def _run_command(project: Project, args: argparse.Namespace) -> Any:
    registry = model_registry(project.spark, project.path("registry"))
    match args.step:
        case "status":
            return artifact_status(project)
        case "audit":
            return audit_project(project)
        case "models":
            return registry_listing(registry.read()).orderBy(
                "trained_at", ascending=False
            )
        case "track":
            tracking_df = track_models(registry.read(), project.path("tracking"))
            return tracking_df.orderBy(
                tracking_df.entry_id.desc(), "field_kind", "field_name"
            )
        case "runs":
            return mode_kpis(read_run_records(project))
        case "stages":
            return stage_timings(read_run_records(project))
        case "comparison":
            return read_comparison_entries(project)
        case "readers":
            return read_listed_readers(project).orderBy("user_position")
        case "predict":
            return predict_sentiment(project, args.text)
        case "recommend":
            return recommend_for_user(
                read_recommendations(project), args.user, args.top_n
            )
    return run_step(
        project,
        args.step,
        source=args.source,
        mode=args.mode,
        allow_training=args.allow_training,
        clean_first=not args.reuse_cleaned,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one step and print its result. Uses the spark-submit master, defaulting to local mode."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    for step, flag in (("predict", "text"), ("recommend", "user")):
        if args.step == step and getattr(args, flag) is None:
            parser.error(f"{step} needs --{flag}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfwise").setLevel(logging.INFO)

    try:
        settings = _load_settings(args)
        spark = session_builder(f"shelfwise {args.step}").getOrCreate()
        paths = args.output, args.reviews, args.stop_words, args.lemma_forms
        result = _run_command(Project(spark, *paths, settings), args)
    except (FileNotFoundError, PermissionError, ValueError) as error:
        parser.exit(1, f"shelfwise: {error}\n")
    if isinstance(result, DataFrame):
        result.show(max(args.rows, args.top_n), truncate=200)
    else:
        print(json.dumps(result, indent=2))
