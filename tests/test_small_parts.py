"""Smaller pieces: argument checks, binding rules, the command line."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sessionmart.__main__ import main
from sessionmart.schemas import STOCK_INFO
from sessionmart.sinks import tables
from sessionmart.sinks.workspace import new_workspace
from sessionmart.sources.jdbc import read_query
from sessionmart.sources.tables import stream_source_path


def test_partitioned_query_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        read_query(spark, "jdbc:none://nowhere", "SELECT 1", partition_column="id")


def test_stream_source_path_is_a_glob_of_the_table():
    assert stream_source_path("/data/", "price_fetches") == "/data/price_fetches.parque[t]"


def test_append_binds_by_name_and_insert_by_position(spark):
    ws = new_workspace(spark, "binding")
    table = ws.table("stock_info")
    tables.create_table(spark, table, STOCK_INFO, ws.table_root("stock_info"))
    row = ("AAAA", dt.date(2023, 7, 3), 1.0, 2.0, 3.0, 4.0, 5, dt.datetime(2023, 7, 7))
    df = spark.createDataFrame([row], STOCK_INFO)
    tables.append_rows(df.select(*reversed(df.columns)), table)
    tables.insert_select(df, table)
    assert [tuple(r) for r in spark.table(table).collect()] == [row, row]


def test_command_line_writes_a_job_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "mau")
    main(["sessions.monthly_active_users", sf0001, "--output", out])
    assert spark.read.parquet(out).count() > 0


def test_database_append_checks_batch_size(spark):
    from sessionmart.sinks.jdbc import append_to_database

    with pytest.raises(ValueError):
        append_to_database(spark.range(1), "jdbc:none://nowhere", "t", batch_size=0)


def test_shared_folder_is_made_only_when_unset(tmp_path):
    import json
    import subprocess
    import sys

    script = (
        "import json\n"
        "from pyspark.sql import SparkSession\n"
        "from sessionmart.sinks.workspace import shared_folder\n"
        "spark = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
        "before = spark.sparkContext.getCheckpointDir()\n"
        "print(json.dumps([before, shared_folder(spark), shared_folder(spark)]))\n"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    conf_dir = tmp_path / "conf"
    conf_dir.mkdir()
    for configured in (None, str(tmp_path / "shared")):
        if configured:
            (conf_dir / "spark-defaults.conf").write_text(f"spark.checkpoint.dir {configured}\n")
        env = dict(os.environ, SPARK_CONF_DIR=str(conf_dir),
                   PYTHONPATH=os.pathsep.join([root, os.environ.get("PYTHONPATH", "")]))
        done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True,
                              timeout=300, env=env, cwd=str(tmp_path))
        assert done.returncode == 0, done.stderr[-2000:]
        before, first, second = json.loads(done.stdout.strip().splitlines()[-1])
        assert first == second
        if configured:
            assert before == first and str(tmp_path / "shared") in first
        else:
            assert before is None and "sessionmart-checkpoints-" in first


def test_command_line_lists_jobs(capsys):
    main(["--list"])
    listed = capsys.readouterr().out
    assert "sessions.monthly_channel_revenue" in listed and "prices.stored_prices" not in listed


@pytest.mark.parametrize("master,local", [("local", True), ("local[4]", True), ("local-cluster[2,1,1024]", False),
                                          ("yarn", False), ("spark://host:7077", False)])
def test_only_a_local_session_may_use_a_local_folder(master, local):
    from sessionmart.sinks.workspace import shares_local_folders

    assert shares_local_folders(master) is local
