import inspect
from datetime import date
from pathlib import Path

import pytest

from appmarts import cli
from appmarts.jobs import discover_jobs
from appmarts.session import apply_defaults
from tests.support.compare import to_sorted_tuples
from tests.support.rows import order, user


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_job_writes_table_readable_by_other_commands(spark, inputs, tmp_path, capsys):
    input_dir = inputs(shop_users=[user()], shop_orders=[order("o1")])
    date_args = ["--start", "2021-12-05", "--end", "2021-12-06"]
    cli.main(["rfm_snapshots", input_dir, "--output-dir", str(tmp_path), *date_args])
    assert "2 group" in capsys.readouterr().out

    table_path = str(tmp_path / "rfm_snapshots")
    copy_path = str(tmp_path / "copy")
    cli.main(["read_table", table_path, "--save", copy_path])
    assert to_sorted_tuples(spark.read.parquet(copy_path), "execution_date") == [
        (date(2021, 12, 5),)
    ]
    cli.main(["table_folders", table_path])
    assert "execution_date=2021-12-05" in capsys.readouterr().out


def test_rejects_malformed_date(capsys):
    with pytest.raises(SystemExit):
        cli.main(["funnel_weekly", "anywhere", "--run-date", "yesterday"])
    assert "--run-date" in capsys.readouterr().err


def test_every_job_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
    assert all(map(inspect.getdoc, discover_jobs().values()))


def test_defaults_do_not_override_existing_session_config(spark):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    assert apply_defaults(spark.newSession()).conf.get(key) == "true"
    configured_session = spark.newSession()
    configured_session.conf.set(key, "false")
    assert apply_defaults(configured_session).conf.get(key) == "false"
