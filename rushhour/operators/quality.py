"""Data-quality profiles and repeatable samples.

The profiles only measure; no row is removed and no job fails on them.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rushhour.functions.paths import is_csv_name
from rushhour.functions.stamps import derived_once
from rushhour.operators.columns import DEFAULT_METRIC
from rushhour.operators.profiles import typed_readings

log = logging.getLogger(__name__)


def _row_groups(df: DataFrame) -> DataFrame:
    """Distinct whole rows with their multiplicity ``_n`` (NULLs compare equal)."""
    return df.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: NULL count, percentage and whether there is any.

    Empty text and NaN are values, not NULLs. An empty table gives 0 %.
    """
    cols = df.columns
    one = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(c).alias("column_name"),
                F.col(f"_n{i}").alias("n_null"),
            )
            for i, c in enumerate(cols)
        ]
    )
    long = one.select("_rows", F.inline(entries))
    return long.select(
        "position",
        "column_name",
        "n_null",
        F.when(F.col("_rows") > 0, F.col("n_null") * 100.0 / F.col("_rows")).otherwise(F.lit(0.0)).alias("pct_null"),
        (F.col("n_null") > 0).alias("has_null"),
    )


def duplicate_profile(df: DataFrame) -> DataFrame:
    """Rows, distinct whole rows, copies beyond the first and their percentage.

    Counting goes through one aggregation on all columns; partial aggregation
    folds a massively repeated row before the shuffle.
    """
    groups = _row_groups(df)
    one = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
    )
    return one.select(
        "n_rows",
        "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).alias("n_duplicate"),
        F.when(F.col("n_rows") > 0, (F.col("n_rows") - F.col("n_distinct")) * 100.0 / F.col("n_rows"))
        .otherwise(F.lit(0.0))
        .alias("pct_duplicate"),
    )


def quality_report(df: DataFrame, determined: Sequence[str] = ()) -> DataFrame:
    """``(columns_with_nulls, duplicate_rows)`` in one pass; ``(0, 0)`` when empty.

    Rows are told apart by 128 bits of hashes and by which columns are NULL, so text is not shuffled;
    among a billion rows, two different ones are taken for copies with odds of 1 in 10^20. Columns
    whose value follows from the others can be named as ``determined`` and are not hashed.
    """
    absent = [F.when(F.col(f"`{c}`").isNull(), F.lit("1")).otherwise(F.lit("0")) for c in df.columns]
    told = [F.col(f"`{c}`") for c in df.columns if c not in determined]
    # A hash passes over NULLs, hence the text that says where they are.
    hashed = df.select(F.concat(*absent).alias("_nulls"), F.xxhash64(*told).alias("_a"), F.xxhash64(F.lit(1), *told).alias("_b"))
    groups = hashed.groupBy("_nulls", "_a", "_b").agg(F.count(F.lit(1)).alias("_n"))
    one = groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        *[F.coalesce(F.max(F.substring("_nulls", i + 1, 1).cast("int")), F.lit(0)).alias(f"_h{i}") for i in range(len(df.columns))],
    )
    has = [F.col(f"_h{i}") for i in range(len(df.columns))]
    total = has[0]
    for h in has[1:]:
        total = total + h
    return one.select(
        total.cast("int").alias("columns_with_nulls"),
        (F.col("_rows") - F.col("_distinct")).alias("duplicate_rows"),
    )


def log_quality(report_row, where: str = "") -> tuple[int, int]:
    """Log a warning for a positive quality count; return the two counts."""
    nulls, dups = int(report_row["columns_with_nulls"] or 0), int(report_row["duplicate_rows"] or 0)
    if nulls:
        log.warning("%s%d columns hold NULLs", where, nulls)
    if dups:
        log.warning("%s%d duplicate rows", where, dups)
    return nulls, dups


def reconcile_counts(before: DataFrame, after: DataFrame, ts: str = "datatime_ts") -> DataFrame:
    """Row counts across a step and the rows whose timestamp failed to parse.

    Both sides are tagged and counted in a single aggregation, with no join.
    """
    tagged = before.select(F.lit(0).alias("_side"), F.lit(False).alias("_bad")).unionByName(
        after.select(F.lit(1).alias("_side"), F.col(ts).isNull().alias("_bad"))
    )
    one = tagged.agg(
        F.count_if(F.col("_side") == 0).alias("rows_before"),
        F.count_if(F.col("_side") == 1).alias("rows_after"),
        F.count_if((F.col("_side") == 1) & F.col("_bad")).alias("null_timestamps"),
    )
    return one.select(
        "rows_before",
        "rows_after",
        (F.col("rows_before") == F.col("rows_after")).alias("counts_match"),
        "null_timestamps",
    )


def log_reconciled(row) -> None:
    """Log a warning if a step changed the row count or left rows without a timestamp."""
    if not row["counts_match"]:
        log.warning("silver kept %s of %s bronze rows", row["rows_after"], row["rows_before"])
    if row["null_timestamps"]:
        log.warning("%s silver rows have no valid timestamp", row["null_timestamps"])


def keyed_fraction(cols: Sequence[str]) -> Column:
    """A row's position in [0, 1): first 8 hex digits of MD5 over the fields.

    Fields are joined by ``|`` with NULL written as empty text, so identical
    rows always land together and the value never depends on partitioning.
    """
    text = F.concat_ws("|", *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in cols])
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return h / F.lit(float(2**32))


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 42, key: Sequence[str] | None = None) -> DataFrame:
    """A Bernoulli sample without replacement, or a keyed hash sample.

    Spark's seeded ``sample`` changes with the partitioning; passing ``key``
    columns gives a repeatable sample that keeps identical keys together.
    """
    if key is None:
        return df.sample(False, fraction, seed)
    return df.where(keyed_fraction(key) < F.lit(fraction))


def sample_files(files: DataFrame, n: int = 50, seed: int = 42) -> DataFrame:
    """A repeatable pick of at most ``n`` CSV files: ``(pick, file_path)``.

    Candidates are ordered by the hex MD5 of the seed text followed by the
    path, ties by path; Spark keeps only a top-``n`` per task before merging.
    """
    cand = files.where(is_csv_name("file_path")).select(
        "file_path", F.md5(F.concat(F.lit(str(seed)), F.col("file_path"))).alias("_h")
    )
    top = cand.orderBy("_h", "file_path").limit(n)
    w = Window.orderBy("_h", "file_path")
    return top.select(F.row_number().over(w).cast("int").alias("pick"), "file_path")


def row_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """Rows at each named stage as ``(stage, n_rows)``, one aggregation per stage."""
    from functools import reduce

    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("stage"), "n_rows") for name, df in stages.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def judged_readings(rows: DataFrame, metric: str = DEFAULT_METRIC) -> DataFrame:
    """Snapshot lines as typed readings beside their original text, with the ``reasons`` why one is unusable.

    Reasons, in this order: ``bad_id`` (no number in the INT range), ``bad_stamp`` (no real time in the
    file's name or path) and ``bad_value`` (no finite number). A usable line has none.
    """
    typed = typed_readings(rows, metric, keep=["file_path", F.col("id").alias("id_text"), F.col(metric).alias("value_text")])
    checks = {"bad_id": "id", "bad_stamp": "ts", "bad_value": "traffic_value"}
    reasons = F.array_compact(F.array(*[F.when(F.col(c).isNull(), reason) for reason, c in checks.items()]))
    return typed.select("*", derived_once(reasons).alias("reasons"))
