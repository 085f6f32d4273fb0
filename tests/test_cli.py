"""Tests for the command-line interface."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from tallyboard.cli import build_parser, main
from tallyboard.jobs import JOBS
from tallyboard.sources.statements import Parameter


def parse_job_options(command_line: str) -> dict:
    parsed = vars(
        build_parser().parse_args([*command_line.split(), "--source", "tables"])
    )
    common_options = ("job", "source", "warehouse", "output", "format")
    return {name: value for name, value in parsed.items() if name not in common_options}


@pytest.mark.parametrize(
    ("line", "options"),
    [
        ("sales_dashboard", {}),
        ("target_status --warn-ratio 0.85", {"warn_ratio": Decimal("0.85")}),
        ("page_of_sales --skip 10", {"skip": 10}),
        ("load_sales --strict", {"strict": True}),
        ("classify_hostile_logins --no-train", {"train": False}),
        (
            "current_dashboard --as-of 2024-05-06 --user-name bo",
            {"as_of": datetime(2024, 5, 6), "user_name": "bo"},
        ),
        (
            "run_statement_batch --parameters a:numeric(5,2)=1.5 b:text=x=y",
            {
                "parameters": [
                    Parameter("a", "numeric(5,2)", "1.5"),
                    Parameter("b", "text", "x=y"),
                ]
            },
        ),
    ],
)
def test_parses_options_to_job_parameter_types(line, options):
    assert parse_job_options(line) == options


@pytest.mark.parametrize(
    "line", ["nonsense", "target_status --warn-ratio high", "sales_reach_between"]
)
def test_rejects_invalid_commands(line):
    with pytest.raises(SystemExit):
        parse_job_options(line)


def test_help_and_readme_list_every_job():
    help_text = build_parser().format_help()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in JOBS if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_strict_load_exits_with_rejection_reasons(spark, shop_with):
    folders = shop_with(target_feed=[(1, 1000, "2030-02-01", 5)])
    with pytest.raises(SystemExit, match="load_targets: .* 1 bad_date"):
        main(["load_targets", "--source", folders.source, "--strict"])


def test_loaded_data_persists_across_commands(spark, shop_with, tmp_path, capsys):
    folders = shop_with(
        sales_feed=[(1, 1, "2026-01-05 10:00", "", 1002, 2000, "2", "80")]
    )
    path_args = ["--source", folders.source, "--warehouse", folders.warehouse]
    main(["load_sales", *path_args])
    assert "loaded" in capsys.readouterr().out

    output = tmp_path / "result"
    main(
        [
            "current_dashboard",
            *path_args,
            "--user-name=åsa",
            f"--output={output}",
            "--format=json",
        ]
    )
    (row,) = (
        json.loads(line) for file in output.glob("*.json") for line in file.open()
    )
    assert (row["sales"], row["discount_percent"]) == (160, 20)
