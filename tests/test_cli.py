"""Test the command-line interface."""

from pathlib import Path

import pytest

from matinee import cli
from matinee.sources.store import Store


def parse_args(*arguments: str):
    return cli.build_parser().parse_args([*arguments, "--data", "somewhere"])


def test_invalid_option_value_is_reported(capsys):
    with pytest.raises(SystemExit):
        parse_args("recommend", "--n", "ten")
    assert "--n" in capsys.readouterr().err


def test_job_prints_and_saves_result(spark, odd_dir, tmp_path, capsys):
    options = [
        "--data",
        odd_dir,
        "--output",
        str(tmp_path),
        "--save-as",
        "best",
        "--more-than",
        "20",
        "--n",
        "3",
    ]
    cli.main(["top_rated_movies", *options])
    assert "mean_rating" in capsys.readouterr().out
    assert Store(spark, tmp_path).load("best").count() == 3


@pytest.mark.parametrize("document", ["README.md", "docs/JOBS.md"])
def test_every_job_is_documented(document):
    text = (Path(__file__).parents[1] / document).read_text(encoding="utf-8")
    assert [name for name in cli.find_jobs() if f"`{name}`" not in text] == []
