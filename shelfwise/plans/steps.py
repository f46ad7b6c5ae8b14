"""Entry point for running a single pipeline step, or the whole pipeline, by name."""

from __future__ import annotations

from typing import Any

from shelfwise.cluster import run_in_parallel
from shelfwise.operators.runs import MODES, WITHOUT_WORKER
from shelfwise.plans import training
from shelfwise.plans.preprocessing import preprocess
from shelfwise.plans.profiling import profile_reviews
from shelfwise.plans.project import RAW, SOURCES, Project, validate_choice
from shelfwise.plans.recommender import train_recommender
from shelfwise.plans.reporting import compile_final_report
from shelfwise.plans.sentiment import train_baselines

STEPS = {
    "clean": "validate, label and clean the raw export into a Parquet table",
    "eda": "write the profile tables",
    "preprocess": "process the text and write the train, validation and test sets",
    "train_sentiment_baseline": "train, evaluate and register the three sentiment classifiers",
    "train_recommender": "build, evaluate and register the hybrid recommender",
    "train": "run one training mode end to end",
    "compare_training_modes": "train in both modes and report the differences",
    "evaluate": "compile the final report from whatever has been stored",
    "all": "profile, preprocess and report; also train if training is allowed",
}
TRAINING_STEPS = (
    "train_sentiment_baseline",
    "train_recommender",
    "train",
    "compare_training_modes",
)


def run_step(
    project: Project,
    step: str,
    *,
    source: str = RAW,
    mode: str = WITHOUT_WORKER,
    allow_training: bool = False,
    clean_first: bool = True,
) -> Any:
    """Run the named step and return its result. See `STEPS` for the available steps."""
    validate_choice("step", step, tuple(STEPS))
    validate_choice("source", source, SOURCES)
    validate_choice("training mode", mode, MODES)
    if step in TRAINING_STEPS:
        training.require_training_allowed(allow_training)
    options = {"allow_training": allow_training, "clean_first": clean_first}

    match step:
        case "clean":
            return training.run_cleaning(project, report=True)
        case "eda":
            return profile_reviews(project, source)
        case "preprocess":
            return preprocess(project, source)
        case "train_sentiment_baseline":
            return train_baselines(project)
        case "train_recommender":
            return train_recommender(project)
        case "train":
            return training.run_training(project, mode, **options)
        case "compare_training_modes":
            return training.compare_modes(project, **options)
        case "all" if allow_training:
            summary = training.run_training(project, mode, **options)
            profile_reviews(project, training.SOURCE_OF_MODE[mode])
            return summary
        case "all":
            run_in_parallel(
                project.spark,
                lambda: profile_reviews(project, source),
                lambda: preprocess(project, source),
            )
    return compile_final_report(project)
