"""Compress vectors to one byte for each part, with codebooks refined by active-entry Lloyd rounds.

A vector is cut into equal parts, and each part position has a codebook of entries. A round assigns
every part to its nearest entry and moves the entries to the means of their parts. Rows are stored
with the assigned entry and exact distance of each part. In the next round a part whose own entry
stayed where it was compares only the entries that moved against that distance; the others can be no
nearer than before. Other parts look at all entries again. Everything is in whole numbers, so results
depend on neither order nor partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rushhour.operators.locations import broadcast_if_small
from rushhour.sources.tables import materialize

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
BATCH_ROWS = 1024


def whole_components(vector: str | Column, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down; null for a null or empty vector or one with a null or non-finite component.

    Components beyond 2^25 after scaling count as 2^25, so that distances are exact in 64 bits.
    """
    limit = float(1 << 25)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(limit)), F.lit(-limit))).cast("int"))
    return F.when(finite & (F.size(vector) > 0), whole)


def nearest_entries(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of ``book`` for each row of ``parts``, lower ones first, and its squared distance."""
    distances = ((parts[:, None, :] - book[None, :, :]) ** 2).sum(axis=2)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(parts)), nearest]


def reassign(parts: np.ndarray, codes: np.ndarray, distances: np.ndarray, before: np.ndarray, book: np.ndarray) -> None:
    """Bring ``codes`` and ``distances`` of one part position from codebook ``before`` to ``book``."""
    moved = (before != book).any(axis=1)
    active = np.flatnonzero(moved)
    if not len(active):
        return
    rescan = moved[codes]
    codes[rescan], distances[rescan] = nearest_entries(parts[rescan], book)
    kept = np.flatnonzero(~rescan)
    found, near = nearest_entries(parts[kept], book[active])
    found = active[found]
    closer = (near < distances[kept]) | ((near == distances[kept]) & (found < codes[kept]))
    codes[kept[closer]], distances[kept[closer]] = found[closer], near[closer]


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(ends, pa.array(rows.ravel(), kind))


def _assign(rows: DataFrame, book: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """Rows with ``codes`` and ``distances`` under ``book`` (parts, entries, width); ``before`` is the codebook of those they have."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH_ROWS):
                piece = batch.slice(start, BATCH_ROWS)
                parts = _matrix(piece["whole"], np.int64).reshape(piece.num_rows, len(book), -1)
                if before is None:
                    found = [nearest_entries(parts[:, p], book[p]) for p in range(len(book))]
                    codes, distances = (np.stack(x, axis=1) for x in zip(*found))
                else:
                    codes, distances = _matrix(piece["codes"], np.int64), _matrix(piece["distances"], np.int64)
                    for p in range(len(book)):
                        reassign(parts[:, p], codes[:, p], distances[:, p], before[p], book[p])
                columns = [piece["vec_id"], piece["label"], piece["whole"], _lists(codes, pa.int16()), _lists(distances, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "whole", "codes", "distances"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, whole array<int>, codes array<smallint>, distances array<bigint>"
    return rows.mapInArrow(assign, schema)


def _moved_book(coded: DataFrame, book: np.ndarray) -> np.ndarray:
    """Each entry at the mean of its parts, rounded down; unused entries stay."""
    n_parts, n_entries, width = book.shape

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((n_parts * n_entries, width), np.int64), np.zeros(n_parts * n_entries, np.int64)
        for batch in batches:
            places = (_matrix(batch["codes"], np.int64) + np.arange(n_parts) * n_entries).ravel()
            np.add.at(sums, places, _matrix(batch["whole"], np.int64).reshape(-1, width))
            counts += np.bincount(places, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), _lists(sums[used], pa.int64())], ["place", "n", "sums"])

    partial = coded.select("whole", "codes").mapInArrow(total, "place long, n long, sums array<bigint>")
    sums = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(width)]
    moved = book.reshape(-1, width).copy()
    # At most one row for each entry of the codebooks.
    for place, n, entry in partial.groupBy("place").agg(F.sum("n"), F.array(*sums)).collect():
        moved[place] = [int(x) // n for x in entry]
    return moved.reshape(book.shape)


def compress_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (``vec_id``, ``embedding``, ``label``), and the codebooks they refer to.

    Returns ``(vec_id, label, codes, error)``, with one codebook index for each part and the squared
    distances summed over the parts, and the codebooks as an array (part, entry, position). Vectors
    that are null, empty or hold a null or non-finite component are left out. Codebooks start from the
    rows with the smallest ``vec_id``, null last, equal ids by their components; with fewer rows than
    ``entries`` they are smaller. Without any row they are empty. Raises ``ValueError`` if vectors
    differ in length or have no equal parts.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "label", whole_components("embedding", scale).alias("whole")).where("whole is not null")
    shortest, longest = rows.agg(F.min(F.size("whole")), F.max(F.size("whole"))).first()
    if longest is None:
        none = rows.select("vec_id", "label", F.array().cast("array<smallint>").alias("codes"), F.lit(0).cast("long").alias("error"))
        return none, np.zeros((parts, 0, 0), np.int64)
    if shortest != longest or longest % parts:
        raise ValueError(f"vectors of {shortest} to {longest} components cannot be cut into {parts} equal parts each")
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "whole").select("whole").limit(entries).collect()
    book = np.array([r["whole"] for r in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1)
    coded, before = rows, None
    for _ in range(rounds):
        coded = materialize(spark, _assign(coded, book, before), "vector_codes")
        before, book = book, _moved_book(coded, book)
    coded = materialize(spark, _assign(coded, book, before), "vector_codes")
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda a, b: a + b)
    return coded.select("vec_id", "label", "codes", error.alias("error")), book


def vector_code_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code and error of every vector, the error of its label, and a digest of the codebooks."""
    coded, book = compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    labels = broadcast_if_small(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, book.ravel().tolist())).encode()).hexdigest()
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
