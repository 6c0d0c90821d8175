"""Test the CLI commands end to end."""

import json

import pytest

from curbflow.cli import main
from curbflow.sources.tables import Table
from tests.events import as_line, end, onset, start


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands @ to a directory of sample ride and accident files."""
    rides = [
        start(1, 0),
        start(2, 2),
        end(1, 10, 2.5),
        start(3, 0, goal=(-1, 0)),
        end(3, 5),
    ]
    for name, events in {"rides": rides, "accidents": [onset(1, 1)]}.items():
        (tmp_path / name).mkdir()
        # The truncated last line is synthetic test data.
        (tmp_path / name / "events.txt").write_text(
            "\n".join([*map(as_line, events), "1,2"])
        )
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_cleanse_relay_speeds_pipeline_writes_to_stdout(run, capsys):
    run(
        "cleanse --rides @rides --format text --topic @topic --checkpoint @one --mode catch-up"
    )
    run("relay --topic @topic --to-topic @relayed --checkpoint @relay --mode catch-up")
    run("speeds --topic @relayed --output - --checkpoint @two --mode drain")
    records = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [(record["ride_id"], record["avg_speed"]) for record in records] == [
        (1, 15.0)
    ]


@pytest.mark.parametrize(
    "command, rows",
    [
        (
            "popular-places --threshold 1 --window 14 --slide 7 --checkpoint @job --mode drain",
            3,
        ),
        (
            "alerts --accidents @accidents --max-age 0.5 --checkpoint @job --mode drain",
            0,
        ),
        (
            "alerts --accidents @accidents --by-arrival --checkpoint @job --mode catch-up",
            1,
        ),
        ("trips --checkpoint @job --mode drain", 1),
        ("backfill-cleansing --rejects @rejects --bounds -74.3 40.5 -73.7 40.95", 5),
        ("backfill-trips --quarantine @bad", 1),
        ("backfill-places --threshold 1 --window 14 --slide 7", 3),
        ("backfill-alerts --accidents @accidents", 2),
    ],
)
def test_commands_write_output_tables(spark, tmp_path, run, command, rows):
    run(f"{command} --rides @rides --format text --output @output")
    assert Table(spark, str(tmp_path / "output")).read().count() == rows


def test_each_text_input_has_its_own_quarantine(spark, tmp_path, run):
    inputs = "--rides @rides --accidents @accidents --format text"
    run(
        f"alerts {inputs} --quarantine @bad --output - --checkpoint @job --mode catch-up"
    )
    for name, line_no in {"rides": 6, "accidents": 2}.items():
        (row,) = Table(spark, str(tmp_path / "bad" / name)).read().collect()
        assert (row.line_no, row.line_text) == (line_no, "1,2")


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("cleanse --rides @nowhere --topic @topic --checkpoint @job", "no input"),
        (
            "cleanse --rides @rides --topic rides --brokers nohost --checkpoint @job",
            "host:port",
        ),
        (
            "popular-places --rides @rides --threshold -1 --output - --checkpoint @job",
            "threshold",
        ),
        ("alerts --rides @rides --checkpoint @job", "--accidents"),
        (
            "speeds --topic @rides --lateness -1 --output - --checkpoint @job",
            "lateness",
        ),
        ("relay --topic @rides --to-topic @rides --checkpoint @job", "must differ"),
        (
            "repair-trips --rides @rides --output @output --checkpoint @nowhere",
            "no checkpoint",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, command, complaint):
    with pytest.raises(SystemExit):
        run(command)
    assert complaint in capsys.readouterr().err.splitlines()[-1]
