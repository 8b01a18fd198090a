"""Work redone after a failed task gives the same rows.

Runs in its own Spark process whose master allows task retries; a stage
after the numbering fails the first attempt of every task, so each partition
of the numbering is read and computed again.
"""

from __future__ import annotations

import json
import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent("""
    import json, random, sys, tempfile
    import pyarrow as pa
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F
    from sessionmart.operators.numbering import number_rows
    from sessionmart.plans.loads import incremental_upsert
    from sessionmart.schemas import STOCK_INFO
    import datetime as dt

    spark = (SparkSession.builder.master("local[4,3]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "6").getOrCreate())
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="retry-ckpt-"))

    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("first attempt lost")
        yield from batches

    rng = random.Random(5)
    rows = [(rng.choice([1, 2, 100, 100, None]), rng.randint(0, 30), f"k{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, t int, k string")
    numbered = number_rows(df, [F.col("t").asc(), F.col("k").asc()], ["g"])
    flaky = numbered.mapInArrow(fail_first_attempt, numbered.schema)
    got = [[r.g, r.k, r.seq] for r in flaky.collect()]

    root = tempfile.mkdtemp(prefix="retry-tables-")
    batch = spark.createDataFrame(
        [("AAAA", dt.date(2023, 7, d % 5 + 1), 1.0, 1.0, 1.0, float(d), d, dt.datetime(2023, 7, 9, d % 3))
         for d in range(50)], STOCK_INFO)
    upserted = incremental_upsert(spark, batch.mapInArrow(fail_first_attempt, batch.schema),
                                  "retry_stock", root)
    print(json.dumps({"numbered": got, "rows": rows,
                      "upserted": sorted([str(x) for x in r] for r in upserted.collect())}))
""")


def test_numbering_and_upsert_survive_failed_tasks(tmp_path):
    env = dict(os.environ)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env["PYTHONPATH"] = os.pathsep.join([root, env.get("PYTHONPATH", "")])
    done = subprocess.run([sys.executable, "-c", SCRIPT], capture_output=True, text=True,
                          timeout=600, env=env, cwd=str(tmp_path))
    assert done.returncode == 0, done.stderr[-3000:]
    out = json.loads(done.stdout.strip().splitlines()[-1])

    groups = {}
    for g, t, k in out["rows"]:
        groups.setdefault(g, []).append((t, k))
    want = [[g, k, i] for g, members in groups.items()
            for i, (t, k) in enumerate(sorted(members), start=1)]
    def key(r):
        return (r[0] is None, r[0] or 0, r[1])
    assert sorted(out["numbered"], key=key) == sorted(want, key=key)

    latest = {}
    for d in range(50):
        k = (d % 5 + 1)
        cand = (d % 3, float(d))
        latest[k] = max(latest.get(k, cand), cand)
    assert len(out["upserted"]) == 5
    assert sorted(float(r[5]) for r in out["upserted"]) == sorted(v[1] for v in latest.values())
