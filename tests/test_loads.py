"""Table replacement, full refresh and keep-latest upsert.

Price rows and CSV bodies here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sessionmart.plans import loads
from sessionmart.schemas import NAME_GENDER_FILES, PRICE_FETCHES, STOCK_INFO
from sessionmart.sinks import tables
from sessionmart.sinks.workspace import new_workspace
from sessionmart.sources.prices import stamped_prices

D1, D2 = dt.date(2023, 7, 3), dt.date(2023, 7, 4)
T1, T2, T3 = dt.datetime(2023, 5, 5), dt.datetime(2023, 6, 6), dt.datetime(2023, 7, 7)


def prices(spark, rows):
    return spark.createDataFrame(rows, STOCK_INFO)


def stored(spark, ws, rows, name="stock_info"):
    table = ws.table(name)
    tables.staged_replace(spark, prices(spark, rows), table, ws.table_root(name), schema=STOCK_INFO)
    return table


def content(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def ws(spark):
    return new_workspace(spark, "test_loads")


def test_three_stamped_loads_keep_the_last(spark, ws):
    first = ws.table("dummy")
    tables.create_table(spark, first, STOCK_INFO, ws.table_root("dummy"))
    batch = prices(spark, [("AAAA", D1, 1.0, 2.0, 0.5, 1.5, 10, None),
                           ("AAAA", D2, 1.1, 2.1, 0.6, 1.6, 11, None)]).drop("created_date")
    for t in (T1, T2, T3):
        tables.append_stamped(batch, first, t)
    copy = loads.dedup_copy(spark, spark.table(first), ws.table("copy"), ws.table_root("copy"))
    rows = content(copy)
    assert len(rows) == 2 and all(r[-1] == T3 for r in rows)
    again = loads.dedup_copy(spark, spark.table(first), ws.table("copy"), ws.table_root("copy"))
    assert again.count() == 4  # the target is never deduplicated


def test_upsert_rules(spark, ws):
    table = stored(spark, ws, [
        ("AAAA", D1, 1.0, 1.0, 1.0, 1.0, 1, T2),
        ("AAAA", D1, 1.0, 1.0, 1.0, 1.0, 1, T2),   # stored twice
        ("AAAA", D2, 2.0, 2.0, 2.0, 2.0, 2, T2),
        ("BBBB", D1, 3.0, 3.0, 3.0, 3.0, 3, None),
    ])
    batch = prices(spark, [
        ("AAAA", D1, 9.0, 9.0, 9.0, 9.0, 9, T3),    # correction wins
        ("AAAA", D2, 8.0, 8.0, 8.0, 8.0, 8, T1),    # stale backfill loses
        ("BBBB", D1, 4.0, 4.0, 4.0, 4.0, 4, T1),    # beats a null stamp
        ("CCCC", D1, 5.0, 5.0, 5.0, 5.0, 5, T1),    # new key
    ])
    result = content(loads.incremental_upsert(spark, batch, table, ws.table_root("stock_info")))
    assert result == [
        ("AAAA", D1, 9.0, 9.0, 9.0, 9.0, 9, T3),
        ("AAAA", D2, 2.0, 2.0, 2.0, 2.0, 2, T2),
        ("BBBB", D1, 4.0, 4.0, 4.0, 4.0, 4, T1),
        ("CCCC", D1, 5.0, 5.0, 5.0, 5.0, 5, T1),
    ]
    again = content(loads.incremental_upsert(spark, batch, table, ws.table_root("stock_info")))
    assert again == result


def test_equal_stamps_go_to_larger_close(spark, ws):
    table = stored(spark, ws, [("AAAA", D1, 1.0, 1.0, 1.0, 5.0, 1, T2)])
    batch = prices(spark, [("AAAA", D1, 1.0, 1.0, 1.0, 4.0, 1, T2)])
    result = content(loads.incremental_upsert(spark, batch, table, ws.table_root("stock_info")))
    assert result == [("AAAA", D1, 1.0, 1.0, 1.0, 5.0, 1, T2)]


def test_first_upsert_creates_the_table(spark, ws):
    batch = prices(spark, [("AAAA", D1, 1.0, 1.0, 1.0, 1.0, 1, T1)] * 2)
    table = ws.table("fresh")
    result = loads.incremental_upsert(spark, batch, table, ws.table_root("fresh"))
    assert result.count() == 1


def test_batches_commute(spark, sf0001):
    fetches = spark.read.parquet(f"{sf0001}/price_fetches.parquet")
    from sessionmart.sources.prices import stamped_prices

    a = new_workspace(spark, "commute_a")
    b = new_workspace(spark, "commute_b")
    early, late = fetches.where("fetch_id % 2 = 0"), fetches.where("fetch_id % 2 = 1")
    for ws_, order in ((a, (early, late)), (b, (late, early))):
        for part in order:
            loads.incremental_upsert(spark, stamped_prices(part), ws_.table("t"), ws_.table_root("t"))
    assert content(spark.table(a.table("t"))) == content(spark.table(b.table("t")))


def test_daily_runs_equal_one_catch_up(spark, sf0001):
    fetches = spark.read.parquet(f"{sf0001}/price_fetches.parquet")
    days = sorted({r[0] for r in fetches.select(F.col("fetched_at").cast("date")).distinct().collect()},
                  key=lambda d: (d is None, d))
    daily = new_workspace(spark, "daily")
    for day in days + [days[0]]:  # rerunning a day changes nothing
        loads.daily_price_upsert(spark, fetches, daily.table("t"), daily.table_root("t"), day)
    once = new_workspace(spark, "once")
    loads.load_price_days(spark, fetches, once.table("t"), once.table_root("t"))
    assert content(spark.table(daily.table("t"))) == content(spark.table(once.table("t")))


def test_failed_check_keeps_old_rows(spark, ws):
    table = stored(spark, ws, [("AAAA", D1, 1.0, 1.0, 1.0, 1.0, 1, T1)])
    before = content(spark.table(table))
    empty = spark.createDataFrame([], STOCK_INFO)
    with pytest.raises(tables.CheckFailed):
        tables.staged_replace(spark, empty, table, ws.table_root("stock_info"),
                              checks=[tables.at_least(1)])
    assert content(spark.table(table)) == before


def test_failed_computation_keeps_old_rows(spark, ws):
    table = stored(spark, ws, [("AAAA", D1, 1.0, 1.0, 1.0, 1.0, 1, T1)])
    before = content(spark.table(table))
    failing = spark.table(table).withColumn("volume", F.raise_error(F.lit("boom")).cast("long"))
    with pytest.raises(Exception):
        tables.staged_replace(spark, failing, table, ws.table_root("stock_info"))
    assert content(spark.table(table)) == before


def test_snapshot_keeps_old_rows(spark, ws):
    rows = [("AAAA", D1, 1.0, 1.0, 1.0, 1.0, 1, T1), ("AAAA", D1, 1.0, 1.0, 1.0, 1.0, 1, T1)]
    table = stored(spark, ws, rows)
    snap = tables.snapshot_table(spark, table, ws.table("snap"), ws.table_root("snap"))
    loads.replace_with_latest(spark, table, ws.table_root("stock_info"))
    assert spark.table(table).count() == 1
    assert snap.count() == 2


def test_drop_and_clear(spark, ws):
    table = stored(spark, ws, [("AAAA", D1, 1.0, 1.0, 1.0, 1.0, 1, T1)])
    cleared = tables.clear_table(spark, table, ws.table_root("stock_info"))
    assert cleared.count() == 0 and cleared.schema == STOCK_INFO
    assert tables.drop_table(spark, table) is True
    assert tables.drop_table(spark, table) is False


def test_column_default_is_one_load_time(spark, ws):
    table = ws.table("defaults")
    tables.create_table(spark, table, STOCK_INFO, ws.table_root("defaults"),
                        defaults={"created_date": "localtimestamp()"})
    rows = prices(spark, [("AAAA", D1, 1.0, 1.0, 1.0, 1.0, 1, None),
                          ("BBBB", D2, 1.0, 1.0, 1.0, 1.0, 1, None)])
    start = dt.datetime.now() - dt.timedelta(seconds=1)
    tables.insert_with_defaults(spark, rows, table, [c for c in STOCK_INFO.names if c != "created_date"])
    stamps = {r.created_date for r in spark.table(table).collect()}
    assert len(stamps) == 1
    (stamp,) = stamps
    assert start <= stamp <= dt.datetime.now() + dt.timedelta(seconds=1)


# Made-up landed files: a good one, a malformed one, a header-only one.
GOOD = "name,gender\nO'Neil,M\n\"p,q\",F\r\nO'Neil,M\n"
BAD = "name,gender\nBad,F,2019\n"
EMPTY = "name,gender\n"


def landed(spark, *bodies):
    rows = [(f"f{i}.csv", dt.datetime(2021, 1, 1 + i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, NAME_GENDER_FILES)


def test_five_refreshes_leave_one_copy(spark, ws):
    files = landed(spark, GOOD)
    for _ in range(5):
        result = loads.refresh_from_file(spark, files, "f0.csv", ws.table("names"), ws.table_root("names"))
    assert sorted(tuple(r) for r in result.collect()) == [("O'Neil", "M"), ("O'Neil", "M"), ("p,q", "F")]


def test_malformed_file_raises_and_keeps_table(spark, ws):
    files = landed(spark, GOOD, BAD, EMPTY)
    table = ws.table("names")
    loads.refresh_from_file(spark, files, "f0.csv", table, ws.table_root("names"))
    with pytest.raises(loads.MalformedFile):
        loads.refresh_from_file(spark, files, "f1.csv", table, ws.table_root("names"))
    assert spark.table(table).count() == 3
    assert loads.refresh_from_file(spark, files, "f2.csv", table, ws.table_root("names")).count() == 0


def test_refresh_from_files_keeps_newest_good_file(spark, ws):
    files = landed(spark, GOOD, BAD)
    result = loads.refresh_from_files(spark, files, ws.table("names"), ws.table_root("names"))
    assert result.count() == 3
    none_good = loads.refresh_from_files(spark, landed(spark, BAD), ws.table("n2"), ws.table_root("n2"))
    assert none_good.count() == 0


def test_refresh_from_csv_files_on_storage(spark, ws, scratch):
    import os

    good = os.path.join(scratch, "good")
    os.makedirs(good)
    with open(os.path.join(good, "a.csv"), "w", newline="") as f:
        f.write("name,gender\r\nO'Neil,M\r\n\"p,q\",F\r\n,M\r\n")
    table = ws.table("names")
    rows = content(loads.refresh_from_csv_files(spark, good, table, ws.table_root("names")))
    assert rows == [("", "M"), ("O'Neil", "M"), ("p,q", "F")]
    assert content(loads.refresh_from_csv_files(spark, good, table, ws.table_root("names"))) == rows

    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "b.csv"), "w") as f:
        f.write("name,gender\nBad,F,2019\n")
    with pytest.raises(Exception):
        loads.refresh_from_csv_files(spark, bad, table, ws.table_root("names"))
    assert content(spark.table(table)) == rows


def test_pending_batches_resume_and_rerun(spark, sf0001):
    fetches = spark.read.parquet(f"{sf0001}/price_fetches.parquet")
    days = sorted(r[0] for r in fetches.select(F.col("fetched_at").cast("date")).distinct().collect()
                  if r[0] is not None)
    middle = days[len(days) // 2]
    ws = new_workspace(spark, "pending")
    args = (ws.table("t"), ws.table_root("t"), ws.table("log"), ws.table_root("log"))
    loads.load_pending_batches(spark, fetches, *args, through_day=middle)
    batches = {r[0]: r[1] for r in fetches.select("fetch_id", F.col("fetched_at").cast("date")).distinct().collect()}
    logged = sorted(r[0] for r in spark.table(ws.table("log")).collect())
    assert logged == sorted(i for i, d in batches.items() if d is None or d <= middle)
    loads.load_pending_batches(spark, fetches, *args)           # resume: the rest
    loads.load_pending_batches(spark, fetches, *args)           # rerun: nothing new
    once = new_workspace(spark, "pending_once")
    loads.load_price_days(spark, fetches, once.table("t"), once.table_root("t"))
    assert content(spark.table(ws.table("t"))) == content(spark.table(once.table("t")))
    assert sorted(r[0] for r in spark.table(ws.table("log")).collect()) == sorted(batches)


def test_batches_landing_after_their_day_was_loaded(spark, ws):
    def fetch(symbol, close, at, fetch_id):
        return (symbol, "2023-07-03 00:00:00", 1.0, 2.0, 0.5, close, 10, at, fetch_id)

    first = [fetch("AAAA", 1.5, T1, 1), fetch("BBBB", 3.0, None, 2)]
    late = [fetch("AAAA", 1.7, T1 + dt.timedelta(hours=1), 3), fetch("CCCC", 9.0, T1, 4)]
    args = (ws.table("late"), ws.table_root("late"), ws.table("late_log"), ws.table_root("late_log"))
    loads.load_pending_batches(spark, spark.createDataFrame(first, PRICE_FETCHES), *args)
    everything = spark.createDataFrame(first + late, PRICE_FETCHES)
    got = loads.load_pending_batches(spark, everything, *args)
    want = loads.incremental_upsert(spark, stamped_prices(everything), ws.table("all"), ws.table_root("all"))
    assert content(got) == content(want)
    assert {r.symbol: r.close for r in got.collect()} == {"AAAA": 1.7, "BBBB": 3.0, "CCCC": 9.0}


def test_unused_versions_and_replacing_create(spark, ws):
    table = stored(spark, ws, [("AAAA", D1, 1.0, 1.0, 1.0, 1.0, 1, T1)], "versions")
    assert tables.unused_versions(spark, table, ws.table_root("versions")) == []
    tables.clear_table(spark, table, ws.table_root("versions"))
    assert len(tables.unused_versions(spark, table, ws.table_root("versions"))) == 1
    assert not tables.create_table(spark, table, STOCK_INFO, ws.table_root("versions"))
    assert tables.create_table(spark, table, STOCK_INFO, ws.table_root("versions"), replace=True)


def test_malformed_files_are_named(spark, ws, caplog):
    files = spark.createDataFrame([("good.csv", T1, "name,gender\nAda,F"), ("bad.csv", T2, "name,gender\nAda")],
                                  NAME_GENDER_FILES)
    with caplog.at_level("WARNING"):
        assert loads.refresh_from_files(spark, files, ws.table("names"), ws.table_root("names")).count() == 1
    assert "bad.csv" in caplog.text and "good.csv" not in caplog.text


def test_only_the_first_names_of_malformed_files_are_gathered(spark):
    rows = [(f"bad{i:02}.csv", T2, "name,gender\nAda") for i in range(30)] + [("good.csv", T1, "name,gender\nAda,F"), ("none.csv", T2, None)]
    files = spark.createDataFrame(rows, NAME_GENDER_FILES)
    newest, malformed, names = loads.check_landed_files(files)
    assert (newest["file_name"], malformed, names) == ("good.csv", 30, [f"bad{i:02}.csv" for i in range(20)])
    assert loads.check_landed_files(files.limit(0)) == (None, 0, [])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_partition_upsert_equals_full_upsert_and_skips_untouched(spark, folder):
    import os

    from sessionmart.sources.prices import stamped_prices

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    fetches = spark.read.parquet(f"{data_dir}/price_fetches.parquet")
    stock = spark.read.parquet(f"{data_dir}/stock_info.parquet")
    ids = sorted(r[0] for r in fetches.select("fetch_id").distinct().collect())
    first, second = fetches.where(F.col("fetch_id") < ids[-1]), fetches.where(F.col("fetch_id") == ids[-1])

    part = new_workspace(spark, "partitioned")
    full = new_workspace(spark, "full")
    table = part.table("stock_info")
    loads.upsert_partitions(spark, stock, table, part.table_root("stock_info"))
    loads.upsert_partitions(spark, stamped_prices(first), table, part.table_root("stock_info"))
    before = {r[0]: r[1] for r in spark.table(table)
              .select("date", F.input_file_name()).distinct().collect()}
    result = loads.upsert_partitions(spark, stamped_prices(second), table, part.table_root("stock_info"))

    ref = loads.incremental_upsert(spark, stock, full.table("t"), full.table_root("t"))
    ref = loads.incremental_upsert(spark, stamped_prices(fetches), full.table("t"), full.table_root("t"))
    assert content(result.select(*ref.columns)) == content(ref)

    touched = {r[0] for r in stamped_prices(second).select("date").distinct().collect()}
    after = {r[0]: r[1] for r in spark.table(table).select("date", F.input_file_name()).distinct().collect()}
    untouched = [d for d in before if d not in touched]
    assert untouched and all(after[d] == before[d] for d in untouched)
    assert any(after[d] != before.get(d) for d in touched)


def test_partition_upsert_needs_the_partition_in_the_key(spark, ws):
    with pytest.raises(ValueError):
        loads.upsert_partitions(spark, prices(spark, []), ws.table("p"), ws.table_root("p"),
                                partition_column="volume")


def test_partition_upsert_reads_only_touched_partitions(spark, ws, monkeypatch):
    table = ws.table("pruned")
    rows = [("AAAA", dt.date(2023, 7, d), 1.0, 1.0, 1.0, 1.0, 1, T1) for d in range(1, 11)]
    loads.upsert_partitions(spark, prices(spark, rows), table, ws.table_root("pruned"))
    seen = []
    original = loads.latest_per_key

    def spy(df, *args, **kwargs):
        seen.append(df)
        return original(df, *args, **kwargs)

    monkeypatch.setattr(loads, "latest_per_key", spy)
    batch = prices(spark, [("AAAA", dt.date(2023, 7, 3), 2.0, 2.0, 2.0, 2.0, 2, T2)])
    result = loads.upsert_partitions(spark, batch, table, ws.table_root("pruned"))
    plan = seen[0]._jdf.queryExecution().executedPlan().toString()
    assert "(date#" in plan and "= 2023-07-03)]" in plan and "PartitionFilters: []" not in plan
    assert result.count() == 10 and result.where("close = 2.0").count() == 1


def test_upsert_key_is_a_parameter(spark, ws):
    rows = [("AAAA", D1, 1.0, 1.0, 1.0, 1.0, 1, T1), ("BBBB", D1, 2.0, 2.0, 2.0, 2.0, 2, T2)]
    by_date = loads.incremental_upsert(spark, prices(spark, rows), ws.table("by_date"),
                                       ws.table_root("by_date"), keys=["date"])
    assert content(by_date) == [("BBBB", D1, 2.0, 2.0, 2.0, 2.0, 2, T2)]
    by_symbol = loads.incremental_upsert(spark, prices(spark, rows), ws.table("by_symbol"),
                                         ws.table_root("by_symbol"))
    assert len(content(by_symbol)) == 2


def test_stamp_given_at_load(spark, ws):
    batch = prices(spark, [("AAAA", D1, 1.0, 1.0, 1.0, 1.0, 1, None)])
    result = loads.incremental_upsert(spark, batch, ws.table("stamped"), ws.table_root("stamped"), loaded_at=T3)
    assert [r.created_date for r in result.collect()] == [T3]
