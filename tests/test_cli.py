from datetime import date

import pytest

from crosstally import cli
from tests.support import (
    MASTER_DATA,
    count_rows_by_value,
    make_header,
    line,
    message,
    stored,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_command_supports_help(capsys):
    parser = cli.build_parser()
    for name in cli.COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
    assert "--movements-date-from" in capsys.readouterr().out


def test_day_defaults_to_today(extract, output):
    today = f"{date.today():%Y%m%d}"
    folder = extract(
        integration_queue=[message(1, imported_on=today, payload=today), message(2)]
    )
    cli.main(
        [
            "queue_monitor",
            folder,
            "--since",
            "11:00",
            "--save",
            f"{output}/result.parquet",
        ]
    )
    assert list(count_rows_by_value(stored(output, "result"), "record_id")) == [(1,)]


def test_options_are_passed_to_job(extract, output, capsys):
    folder = extract(
        **MASTER_DATA, inbound_headers=[make_header("D1")], inbound_items=[line("D1")]
    )
    options = "--branch 0103 --date-from 2023-03-01 --date-to 2023-03-31"
    options += " --item-no 4 --no-errors-only"
    cli.main(["item_repair_commands", folder, "--output", output, *options.split()])
    commands = stored(f"{output}/repair_commands", "commands")
    assert list(count_rows_by_value(commands, "branch", "date_to", "item_no")) == [
        ("0103", date(2023, 3, 31), 4)
    ]
    assert "INTEGRAR" in capsys.readouterr().out


def test_write_job_requires_output_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["ledger_load", "anywhere"])
    assert "--output" in capsys.readouterr().err


def test_validation_error_exits_with_one_line_message(output):
    options = ["--output", output, "--branch", "220", "--command", "RUN"]
    with pytest.raises(SystemExit, match="command must be one of PREVIEW, EXECUTE"):
        cli.main(["item_repair_commands", "anywhere", *options])
