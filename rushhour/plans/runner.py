"""One entry point running every layer in order, resumable after a stop.

Layers live under one base folder. After a layer is written, a small stage
record ``(stage, n_rows, run)`` is stored beside it; a restarted run skips the
stages already recorded for it and continues with the first one that is not.
Every layer is replaced, never appended, so rerunning a stage cannot add rows.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rushhour.operators.columns import DEFAULT_METRIC
from rushhour.plans.sql_common import READINGS, TARGET_HOURS_SQL, with_ctes
from rushhour.plans.jobs import write_bronze, write_clusters, write_gold, write_silver
from rushhour.sources.sinks import overwrite_table
from rushhour.sources.tables import Inputs, job_dir, path_exists

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "gold", "clusters")


def _record(spark: SparkSession, base: str, stage: str, n_rows: int, run: str) -> None:
    rows = spark.createDataFrame([(stage, int(n_rows), run)], "stage STRING, n_rows BIGINT, run STRING")
    overwrite_table(rows.coalesce(1), f"{base}/_stages/{stage}")


def completed_stages(spark: SparkSession, base: str, run: str = "") -> list[str]:
    """Stages whose layer and record were both written by ``run``, in run order."""
    done = []
    for s in STAGES:
        path = f"{base}/_stages/{s}"
        if not path_exists(spark, f"{path}/_SUCCESS") or spark.read.parquet(path).first()["run"] != run:
            break
        done.append(s)
    return done


def stage_counts(spark: SparkSession, base: str, run: str = "") -> DataFrame:
    """The recorded ``(stage, n_rows)`` of every stage that ``run`` completed."""
    done = completed_stages(spark, base, run)
    if not done:
        return spark.createDataFrame([], "stage STRING, n_rows BIGINT")
    return spark.read.parquet(*[f"{base}/_stages/{s}" for s in done]).select("stage", "n_rows")


def input_state(spark: SparkSession, paths: Sequence[str]) -> str:
    """A short text that changes whenever a file below ``paths`` is added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    n, total = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{n} files {total}"


def current_run(spark: SparkSession, base: str, state: str) -> str:
    """The run to go on with at ``base``: the last one if it was stopped and its input is as it was, else a new one."""
    path = f"{base}/_run"
    number = 0
    if path_exists(spark, f"{path}/_SUCCESS"):
        last = spark.read.parquet(path).first()
        number, run = last["number"], f"{last['number']}: {last['state']}"
        if last["state"] == state and completed_stages(spark, base, run) != list(STAGES):
            return run
    overwrite_table(spark.createDataFrame([(number + 1, state)], "number BIGINT, state STRING").coalesce(1), path)
    return f"{number + 1}: {state}"


def run_layers(
    spark: SparkSession,
    rows: DataFrame,
    catalogs: Sequence[DataFrame],
    base: str,
    metric: str = DEFAULT_METRIC,
    k: int = 4,
    seed: int = 42,
    stop_after: str | None = None,
    run: str = "",
) -> DataFrame:
    """Run bronze, silver, gold and clusters from the first stage that ``run`` has not completed.

    ``stop_after`` ends the run after that stage (a planned stop); calling
    again resumes. Raises when the metric or the feature columns are missing.
    Returns the rows per stage.
    """
    done = completed_stages(spark, base, run)
    todo = STAGES[len(done):]
    for stage in todo:
        if stage == "bronze":
            n = write_bronze(spark, rows, catalogs, f"{base}/bronze").count()
        elif stage == "silver":
            n = write_silver(spark, f"{base}/bronze", f"{base}/silver").count()
        elif stage == "gold":
            n = write_gold(spark, f"{base}/silver", f"{base}/gold", metric=metric).count()
        else:
            n = write_clusters(spark, f"{base}/gold", f"{base}/clusters", k=k, seed=seed).count()
        _record(spark, base, stage, n, run)
        log.info("stage %s: %d rows", stage, n)
        if stop_after == stage:
            break
    return stage_counts(spark, base, run)


def run_all_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every layer from the stored raw lines and catalogs, with rows per stage.

    A run that was stopped goes on from its first open stage, unless its input has changed since. After a
    complete run, or on new input, all layers are built again in place of the earlier ones.
    """
    inp = Inputs(spark, tables_dir)
    base = job_dir(spark, "run_all_layers", tables_dir)
    state = input_state(spark, [inp.path(t) for t in ("snapshot_rows", "locpoints_2024", "locpoints_2025")])
    return run_layers(spark, inp.snapshot_rows(), inp.catalogs(), base, run=current_run(spark, base, state))


RUN_ALL_LAYERS_SQL = with_ctes(READINGS) + f"""
, g AS (SELECT count(*) AS n FROM (SELECT DISTINCT id_int_ FROM local_readings WHERE hour_mx_ IN {TARGET_HOURS_SQL}))
SELECT 'bronze' AS stage, count(*) AS n_rows FROM snapshot_rows
UNION ALL SELECT 'silver', count(*) FROM snapshot_rows
UNION ALL SELECT 'gold', n FROM g
UNION ALL SELECT 'clusters', n FROM g
"""
