import json
import random
import shutil
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from shelfwise import cli
from shelfwise.plans.project import Project
from shelfwise.plans.steps import TRAINING_STEPS, run_step
from shelfwise.settings import RecommenderSettings, Settings
from shelfwise.sources import schemas
from tests.support import list_scratch_tables

VALID_ROWS = 400
# Synthetic text with special characters to test quoting and escaping in the CSV outputs.
SPECIAL_CHARS_TEXT = ' 1, "2"\r\n3\\ '


def read_csv_dir(path):
    return pd.concat(map(pd.read_csv, Path(path).glob("*.csv")))


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory):
    rng = random.Random(12)
    words_by_rating = {
        1: "dull weak",
        3: "okay fair",
        4: "great vivid",
        5: "great moving",
    }
    rows = [
        (-1, "b0", None, "5", "No reader", "", ""),
        (0, "b0", "u0", "5", SPECIAL_CHARS_TEXT, None, None),
    ]
    for row_no in range(1, VALID_ROWS):
        rating = rng.choice(list(words_by_rating))
        words = rng.choices(
            f"the plot story &amp; {words_by_rating[rating]} {words_by_rating[rating]}".split(),
            k=8,
        )
        item_id = f"b{rng.randrange(40)}"
        user_id = f"u{rng.randrange(45)}"
        rows.append(
            (row_no, item_id, user_id, str(rating), " ".join(words), "A, b", "1")
        )
    path = str(tmp_path_factory.mktemp("input") / "export")
    spark.createDataFrame(rows, schemas.REVIEW_EXPORT).write.parquet(path)
    return path


@pytest.fixture
def project(spark, export, tmp_path):
    return Project(spark, str(tmp_path), export)


@pytest.fixture(scope="module")
def trained(spark, export, tmp_path_factory):
    """Return a project trained in both modes; its stored models are from the 'with_worker' run."""
    settings = Settings(recommender=RecommenderSettings(min_interactions=0))
    lexicon_dir = tmp_path_factory.mktemp("words")
    spark.createDataFrame([("the",), ("plot",)], schemas.STOP_WORDS).write.parquet(
        f"{lexicon_dir}/stop"
    )
    spark.createDataFrame([("dreary", "dull")], schemas.LEMMA_FORMS).write.parquet(
        f"{lexicon_dir}/lemma"
    )
    paths = (
        str(tmp_path_factory.mktemp("output")),
        export,
        f"{lexicon_dir}/stop",
        f"{lexicon_dir}/lemma",
    )
    project = Project(spark, *paths, settings)
    scratch_tables_before = list_scratch_tables(spark)
    run_step(project, "compare_training_modes", allow_training=True)
    assert (
        list_scratch_tables(spark) == scratch_tables_before
    ), "Finished jobs must leave no scratch table"
    return project


@pytest.fixture
def trained_copy(trained, tmp_path):
    return replace(
        trained, output=str(shutil.copytree(trained.output, tmp_path / "copy"))
    )


def test_run_step_rejects_unknown_names_and_training_without_opt_in(project):
    for kwargs in (
        {"step": "x"},
        {"step": "eda", "source": "x"},
        {"step": "all", "mode": "x"},
    ):
        with pytest.raises(ValueError, match="Unknown"):
            run_step(project, **kwargs)
    for step in TRAINING_STEPS:
        with pytest.raises(PermissionError):
            run_step(project, step)
    assert not list(Path(project.output).iterdir())


def test_cli_serves_stored_models(trained, capsys):
    cli.main(["predict", "--output", trained.output, "--text", "A great, moving story"])
    assert json.loads(capsys.readouterr().out)["sentiment"] == "Positive"

    cli.main(["recommend", "--output", trained.output, "--user", "u1", "--top-n", "3"])
    assert capsys.readouterr().out.count("u1|") == 3
    expected_twice = {
        "models": "svd_recommender_v1",
        "runs": "success",
        "stages": "train_recommender",
    }
    for step, expected_text in expected_twice.items():
        cli.main([step, "--output", trained.output])
        assert capsys.readouterr().out.count(expected_text) == 2
    for step, expected_text in (
        ("comparison", "ndcg_at_10"),
        ("readers", "u0|"),
        ("track", "pool_size"),
    ):
        cli.main([step, "--output", trained.output, "--rows", "99"])
        assert expected_text in capsys.readouterr().out
    with pytest.raises(SystemExit):
        cli.main(["train", "--output", trained.output])
    assert "--allow-training" in capsys.readouterr().err
