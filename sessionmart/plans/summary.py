"""Summary tables that publish only after their checks pass.

A ``SummarySpec`` names the table to publish, the query that builds it and
its row-count checks.  ``build_summary`` runs it in four steps:

1. input checks on the source tables; a failure stops the build;
2. the query is staged as ``temp_<table>``, a table of its own at a fresh
   location;
3. output checks on the staged table;
4. publish: the summary table is switched to the staged location (or created
   there) in one catalog update, and the staging entry is dropped.

A failed check raises ``SummaryCheckFailed`` carrying the report, and the
previously published table stays as it was.  Running a spec again gives the
same table.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmart.functions.dates import month_label
from sessionmart.plans.checks import CountCheck, SqlCheck, run_checks
from sessionmart.schemas import ddl
from sessionmart.sinks.tables import drop_table, new_version_path, table_exists
from sessionmart.sinks.workspace import Workspace


log = logging.getLogger(__name__)


class SummaryCheckFailed(RuntimeError):
    def __init__(self, message: str, run: "SummaryRun"):
        super().__init__(message)
        self.run = run


@dataclass(frozen=True)
class SummarySpec:
    """A summary table, the query that builds it and its checks.

    ``query`` is Spark SQL text or a function of the session returning a
    DataFrame.  Output checks name their table as ``{table}``, which is
    filled in with the staged table's name.
    """

    table: str
    query: str | Callable[[SparkSession], DataFrame]
    input_checks: Sequence[CountCheck | SqlCheck] = ()
    output_checks: Sequence[CountCheck | SqlCheck] = field(
        default_factory=lambda: (CountCheck("{table}", "{table}", 1),))

    @classmethod
    def from_dict(cls, spec: dict) -> "SummarySpec":
        """A spec written as a plain dict of SQL text.

        Keys: ``table``, ``main_sql`` and ``input_check`` / ``output_check``,
        lists of ``{"sql": ..., "count": minimum}``.  In output checks
        ``{schema}`` stands for the database the summary is built in and
        ``{table}`` for the summary's name, so
        ``SELECT COUNT(1) FROM {schema}.temp_{table}`` counts the staged
        result.  All SQL is Spark SQL.  Any ``schema`` key is ignored: the
        summary is published into the workspace it is built in.
        """
        inputs = tuple(SqlCheck(f"input_{i + 1}", c["sql"], int(c["count"]))
                       for i, c in enumerate(spec.get("input_check", ())))
        outputs = tuple(SqlCheck(f"output_{i + 1}", c["sql"], int(c["count"]))
                        for i, c in enumerate(spec.get("output_check", ())))
        if outputs:
            return cls(spec["table"], spec["main_sql"], inputs, outputs)
        return cls(spec["table"], spec["main_sql"], inputs)


@dataclass
class SummaryRun:
    table_name: str
    input_passed: bool | None = None
    output_passed: bool | None = None
    published: bool = False
    row_count: int | None = None
    report: list[dict] = field(default_factory=list)
    error: Exception | None = None


def staged_name(spec: SummarySpec) -> str:
    return f"temp_{spec.table}"


def _build(spark: SparkSession, spec: SummarySpec) -> DataFrame:
    return spark.sql(spec.query) if isinstance(spec.query, str) else spec.query(spark)


def stage(spark: SparkSession, spec: SummarySpec, ws: Workspace) -> tuple[str, str]:
    """Write the spec's result as table ``temp_<table>``; returns its name and location."""
    result = _build(spark, spec)
    path = new_version_path(ws.table_root(spec.table))
    result.write.parquet(path)
    staged = ws.table(staged_name(spec))
    drop_table(spark, staged)
    spark.sql(f"CREATE TABLE {staged} ({ddl(result.schema)}) USING parquet LOCATION '{path}'")
    return staged, path


def output_checks(spec: SummarySpec, staged: str) -> list[CountCheck | SqlCheck]:
    """The spec's output checks pointed at the staged table ``staged`` (``database.temp_<table>``)."""
    database = staged.rsplit(".", 1)[0]
    checks: list[CountCheck | SqlCheck] = []
    for c in spec.output_checks:
        if isinstance(c, SqlCheck):
            sql = c.sql.replace("{schema}", database).replace("{table}", spec.table)
            checks.append(SqlCheck(c.name, sql, c.minimum))
        else:
            checks.append(CountCheck(c.name.format(table=staged_name(spec)),
                                     c.table.format(table=staged), c.minimum))
    return checks


def _recreate(spark: SparkSession, target: str, definition: str) -> None:
    """Create ``target`` anew; an existing table is set aside until that has worked, and put back if it fails."""
    old = f"{target}_{uuid.uuid4().hex[:12]}"
    existed = table_exists(spark, target)
    if existed:
        spark.sql(f"ALTER TABLE {target} RENAME TO {old}")
    try:
        spark.sql(f"CREATE TABLE {target} {definition}")
    except Exception:
        if existed:
            spark.sql(f"ALTER TABLE {old} RENAME TO {target}")
        raise
    if existed:
        drop_table(spark, old)


def build_summary(spark: SparkSession, spec: SummarySpec, ws: Workspace) -> SummaryRun:
    """Check, stage, check and publish ``spec`` into workspace ``ws``."""
    run = SummaryRun(spec.table)
    inputs = run_checks(spark, spec.input_checks)
    run.report.extend(inputs)
    run.input_passed = all(r["passed"] for r in inputs)
    if not run.input_passed:
        raise SummaryCheckFailed(f"input checks of {spec.table} failed: {inputs}", run)

    staged, path = stage(spark, spec, ws)
    outputs = run_checks(spark, output_checks(spec, staged))
    run.report.extend(outputs)
    run.output_passed = all(r["passed"] for r in outputs)
    if not run.output_passed:
        drop_table(spark, staged)
        raise SummaryCheckFailed(f"output checks of {spec.table} failed: {outputs}", run)

    target = ws.table(spec.table)
    schema = spark.table(staged).schema
    if table_exists(spark, target) and spark.table(target).schema.simpleString() == schema.simpleString():
        spark.sql(f"ALTER TABLE {target} SET LOCATION '{path}'")
        spark.catalog.refreshTable(target)
    else:
        # New table, or the query's columns changed: (re)create it at the staged files.
        _recreate(spark, target, f"({ddl(schema)}) USING parquet LOCATION '{path}'")
    drop_table(spark, staged)
    run.published = True
    run.row_count = spark.table(target).count()
    return run


class SummariesFailed(RuntimeError):
    def __init__(self, message: str, runs: list[SummaryRun]):
        super().__init__(message)
        self.runs = runs


def build_summaries(spark: SparkSession, specs: Sequence[SummarySpec], ws: Workspace) -> list[SummaryRun]:
    """Build several summaries; each is checked and published on its own.

    Specs publish different tables, so they run concurrently as separate
    Spark jobs.  Every spec is reported (logged) first; if any build or check failed,
    ``SummariesFailed`` is raised afterwards with all runs, and the tables of
    failed specs are left as they were.
    """
    def one(spec: SummarySpec) -> SummaryRun:
        try:
            return build_summary(spark, spec, ws)
        except SummaryCheckFailed as failed:
            return failed.run
        except Exception as error:  # reported with the other specs' results, then raised
            return SummaryRun(spec.table, error=error)

    with ThreadPoolExecutor(max_workers=max(1, len(specs))) as pool:
        runs = list(pool.map(one, specs))
    for run in runs:
        log.info("summary %s: inputs %s, output %s, published %s, rows %s, error %s", run.table_name,
                 run.input_passed, run.output_passed, run.published, run.row_count, run.error)
    failed = [r.table_name for r in runs if not r.published]
    if failed:
        raise SummariesFailed(f"builds or checks failed for {failed}; those tables were left unchanged", runs) from next(
            (r.error for r in runs if r.error), None)
    return runs


def mau_summary_spec(channels: str = "user_session_channel",
                     timestamps: str = "session_timestamp") -> SummarySpec:
    """Monthly active users, published as ``mau_summary``."""
    from sessionmart.plans.analytics import monthly_active_users

    return SummarySpec(
        table="mau_summary",
        query=lambda spark: monthly_active_users(spark.table(channels), spark.table(timestamps)),
        input_checks=(CountCheck("session_timestamp", timestamps, 1),
                      CountCheck("user_session_channel", channels, 1)),
    )


def channel_summary_spec(channels: str = "user_session_channel",
                         timestamps: str = "session_timestamp") -> SummarySpec:
    """First- and last-touch channel per user, published as ``channel_summary``."""
    from sessionmart.plans.analytics import first_last_channel

    return SummarySpec(
        table="channel_summary",
        query=lambda spark: first_last_channel(spark.table(channels), spark.table(timestamps)),
        input_checks=(CountCheck("user_session_channel", channels, 1),
                      CountCheck("session_timestamp", timestamps, 1)),
    )


def monthly_promoter_score(surveys: DataFrame) -> DataFrame:
    """Responses, promoters, detractors and net promoter score per month.

    Each id counts once, with its latest row, then its highest score; rows
    without an id and scores outside 0 to 10 are no responses.
    """
    latest = (surveys.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.max(F.struct("created_at", "score")).alias("last")).select("last.*").where("score BETWEEN 0 AND 10"))
    counts = latest.groupBy(month_label("created_at").alias("month")).agg(
        F.count("*").alias("responses"), F.count_if(F.col("score") >= 9).alias("promoters"),
        F.count_if(F.col("score") <= 6).alias("detractors"))
    return counts.withColumn("nps", 100.0 * (F.col("promoters") - F.col("detractors")) / F.col("responses"))


def promoter_score_intervals(surveys: DataFrame) -> DataFrame:
    """Each month's ``nps`` with the limits ``low`` and ``high`` within which 95% of resampled scores lie.

    Resampling draws as many responses as the month has from its own, with
    replacement.  The mean of such draws is nearly normal; its limits follow
    from the counts alone, corrected for skewness, so no draw is made.
    """
    n, p, d = (F.col(c).cast("double") for c in ("responses", "promoters", "detractors"))
    mean, square = (p - d) / n, (p + d) / n  # of responses counted as 1, 0 and -1
    variance = square - mean * mean
    third = mean - 3 * mean * square + 2 * mean * mean * mean
    z = 1.959963984540054  # 97.5% of a normal distribution lie below
    skewness = F.coalesce(F.try_divide(third, F.pow(variance, F.lit(1.5)) * F.sqrt(n)), F.lit(0.0)) * (z * z - 1) / 6

    def limit(side: float) -> Column:
        return F.when(variance <= 0, F.col("nps")).otherwise(F.greatest(F.lit(-100.0), F.least(F.lit(100.0), 100 * (
            mean + F.sqrt(variance / n) * (side + skewness)))))

    return monthly_promoter_score(surveys).select("month", "responses", "nps", limit(-z).alias("low"), limit(z).alias("high"))


def nps_summary_spec(surveys: str = "nps") -> SummarySpec:
    """Monthly net promoter score, published as ``nps_summary``."""
    return SummarySpec(table="nps_summary", query=lambda spark: monthly_promoter_score(spark.table(surveys)),
                       input_checks=(CountCheck("nps", surveys, 1),))
