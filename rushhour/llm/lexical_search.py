"""Rank documents for queries by the terms they share, through a prefix tree of the documents.

Documents are reduced to the terms that occur in some query, the most frequent first, so that many
share the start of their term vectors and lie on one path of a tree. A node knows the highest count
of each term below it and the lowest length factor. Together they bound the score of everything
below, and a depth-first search per query skips nodes that cannot reach the documents found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rushhour.sources.tables import materialize

TOP = 20
LEAF_ROWS = 32
# Queries with more different terms together are answered in blocks, each over all documents.
BLOCK_TERMS = 20_000
RANKING_PARTS = 256
NO_ID = np.iinfo(np.int64).max

# Terms are runs of letters and digits of ASCII and of all other characters outside it; only A-Z are lower-cased.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def text_terms(text: str | None) -> list[bytes]:
    """Terms of a text in UTF-8, in order and with repeats; none for null."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


class DocumentTree:
    """Prefix tree over documents, given as flat arrays of term ranks and counts with ``sizes`` terms each.

    ``factors`` are the length factors m and ``ids`` break ties, lower ones first. Nodes are ranges of
    the documents sorted by term vector; a node's children follow each other.
    """

    def __init__(self, sizes: np.ndarray, ranks: np.ndarray, counts: np.ndarray, factors: np.ndarray, ids: np.ndarray, n_terms: int):
        rows = np.repeat(np.arange(len(sizes)), sizes)
        inner = np.lexsort((ranks, rows))
        ranks, counts = ranks[inner], counts[inner]
        ends = np.cumsum(sizes)
        packed, at = ranks.astype(">u4").tobytes(), (ends * 4).tolist()
        vectors = [packed[a:b] for a, b in zip([0, *at], at)]
        self.order = np.array(sorted(range(len(sizes)), key=vectors.__getitem__), np.int64)
        self.sizes, self.factors, self.ids = sizes[self.order], factors[self.order], ids[self.order]
        self.starts = np.r_[0, np.cumsum(self.sizes)]
        moved = np.arange(len(ranks)) + np.repeat((ends - sizes)[self.order] - self.starts[:-1], self.sizes)
        self.ranks, counts = ranks[moved], counts[moved]
        self.values = term_values(counts, np.repeat(self.factors, self.sizes))

        self.nodes, self.children = [(0, len(sizes), 0)], []
        for first, last, depth in self.nodes:  # grows while it is read
            parts = self._split(first, last, depth) if last - first > LEAF_ROWS else []
            self.children.append((len(self.nodes), len(self.nodes) + len(parts)))
            self.nodes += parts
        self._bound(counts, n_terms)

    def _split(self, first: int, last: int, depth: int) -> list[tuple[int, int, int]]:
        """Children of a node: documents that go on with the same term; small neighbours stay together."""
        while True:
            inside = self.sizes[first:last] > depth
            term = np.where(inside, self.ranks[np.where(inside, self.starts[first:last] + depth, 0)], -1)
            cuts = np.flatnonzero(term[1:] != term[:-1]) + 1
            if len(cuts):
                break
            if term[0] < 0:  # equal vectors
                return [(a, min(a + LEAF_ROWS, last), depth) for a in range(first, last, LEAF_ROWS)]
            depth += 1
        parts = []
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), last - first]):
            a, b = a + first, b + first
            if parts and b - parts[-1][0] <= LEAF_ROWS:
                parts[-1] = (parts[-1][0], b, depth)
            else:
                parts.append((a, b, depth))
        return parts

    def _bound(self, counts: np.ndarray, n_terms: int) -> None:
        """Highest term values and lowest ids of all nodes, leaves first."""
        highest = np.zeros((len(self.nodes), n_terms), np.int64)
        lowest, self.lowest_ids = np.zeros(len(self.nodes), np.int64), np.zeros(len(self.nodes), np.int64)
        for node in range(len(self.nodes) - 1, -1, -1):
            (first, last, _), (a, b) = self.nodes[node], self.children[node]
            if a < b:
                highest[a:b].max(axis=0, out=highest[node])
            else:
                part = slice(self.starts[first], self.starts[last])
                np.maximum.at(highest[node], self.ranks[part], counts[part])
            lowest[node], self.lowest_ids[node] = self.factors[first:last].min(), self.ids[first:last].min()
        self.highest = term_values(highest, lowest[:, None])

    def search(self, terms: np.ndarray, weights: np.ndarray, found: np.ndarray, top: int) -> np.ndarray:
        """``found`` with the better documents of this tree: rows (-score, id, document), best first, at most ``top``.

        ``weights`` has a value for every term, ``terms`` those above zero.
        """
        bounds = (self.highest[:, terms] * weights[terms]).sum(axis=1)
        stack = [0]
        while stack:
            node = stack.pop()
            if not bounds[node]:
                continue
            if len(found) == top:
                worst = -found[-1, 0]
                if bounds[node] < worst or (bounds[node] == worst and self.lowest_ids[node] > found[-1, 1]):
                    continue
            a, b = self.children[node]
            if a < b:
                stack += (a + bounds[a:b].argsort(kind="stable")).tolist()
                continue
            first, last, _ = self.nodes[node]
            part = slice(self.starts[first], self.starts[last])
            scores = np.add.reduceat(weights[self.ranks[part]] * self.values[part], self.starts[first:last] - self.starts[first])
            good = np.flatnonzero(scores >= (worst if len(found) == top else 1))
            if len(good):
                rows = np.stack([-scores[good], self.ids[first:last][good], self.order[first:last][good]], axis=1)
                found = np.concatenate([found, rows])
                found = found[np.lexsort((found[:, 1], found[:, 0]))[:top]]
        return found


def term_values(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Value of a term that occurs ``counts`` times in documents of length factor ``factors``."""
    return 1_000_000_000 * counts // (1000 * counts + 12 * factors)


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *values])))


def _restrict(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, counts)``: each document's number of terms, and counts of those in ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = shared.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"].to_pylist():
                found = text_terms(text)
                times = Counter(found)
                known = times.keys() & numbers.keys()
                sizes.append(len(found))
                terms.append(np.fromiter(map(numbers.__getitem__, known), np.int32, len(known)))
                counts.append(np.fromiter(map(times.__getitem__, known), np.int32, len(known)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), _lists(terms), _lists(counts)], ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(restrict, "doc_id long, n long, terms array<int>, counts array<int>")


def _best_of_tasks(docs: DataFrame, queries: list[Counter], weights: np.ndarray, ranks: np.ndarray, n_docs: int, n_all: int, top: int) -> DataFrame:
    """``(query, doc_id, score)`` of the best restricted documents that each task finds for each query."""
    shared = docs.sparkSession.sparkContext.broadcast((queries, weights, ranks))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights, ranks = shared.value
        weighed = []
        for query in queries:
            row = np.zeros(len(ranks), np.int64)
            terms = np.fromiter(query.keys(), np.int64, len(query))
            row[ranks[terms]] = weights[terms] * np.fromiter(query.values(), np.int64, len(query))
            weighed.append((np.flatnonzero(row), row[row > 0]))
        best = [np.zeros((0, 3), np.int64) for _ in queries]
        seen, names = 0, []
        for batch in batches:
            sizes = np.diff(batch["terms"].offsets.to_numpy())
            terms, counts = batch["terms"].flatten().to_numpy(), batch["counts"].flatten().to_numpy().astype(np.int64)
            factors = np.array([75 + 25 * n * n_docs // n_all for n in batch["n"].to_pylist()], np.int64)
            ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
            tree = DocumentTree(sizes, ranks[terms], counts, factors, ids, len(ranks))
            tree.order += seen
            row = np.zeros(len(ranks), np.int64)
            for place, (terms, values) in enumerate(weighed):
                row[terms] = values
                best[place] = tree.search(terms, row, best[place], top)
                row[terms] = 0
            seen += batch.num_rows
            names.append(batch["doc_id"])
        if seen:
            rows = np.concatenate(best)
            query = np.repeat(np.arange(len(best), dtype=np.int32), [len(b) for b in best])
            doc_ids = pa.concat_arrays(names).take(pa.array(rows[:, 2]))
            yield pa.RecordBatch.from_arrays([pa.array(query), doc_ids, pa.array(-rows[:, 0])], ["query", "doc_id", "score"])

    return docs.mapInArrow(search, "query int, doc_id long, score long")


def _ranked(found: DataFrame, keys: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    Returns ``(item_id, rank, doc_id, score)`` with scores above 0; equal scores rank by ``doc_id``, null
    last. Rare terms weigh more, and repeats of a term in a document count less the longer it is. Texts
    that are null or have no terms match nothing. Different texts of one ``item_id``, null included, are
    one item; repeated rows count once. Every row of ``docs`` is ranked by itself.
    """
    spark = docs.sparkSession
    split = F.pandas_udf(lambda texts: texts.map(lambda t: [w.decode() for w in text_terms(t)]), "array<string>")
    terms = items.select("item_id", "text").distinct().select("item_id", F.explode(split("text")).alias("term"))
    terms = materialize(spark, terms.groupBy("item_id", "term").agg(F.count("*").alias("times")), "search_terms")
    blocks = -(-terms.count() // BLOCK_TERMS)
    results = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for block in range(blocks):
        asked: dict[object, Counter] = {}
        vocabulary: dict[bytes, int] = {}
        for item, term, times in terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            asked.setdefault(item, Counter())[vocabulary.setdefault(term.encode(), len(vocabulary))] = times
        if not asked:
            continue
        short = materialize(spark, _restrict(docs, vocabulary), "search_documents").where("n > 0")
        n_docs, n_all = short.agg(F.count("*"), F.sum("n")).first()
        holding = np.zeros(len(vocabulary), np.int64)
        for term, n in short.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        ranks = np.empty(len(holding), np.int64)
        ranks[np.argsort(-holding, kind="stable")] = np.arange(len(holding))
        found = _best_of_tasks(short.where("size(terms) > 0"), list(asked.values()), weights, ranks, n_docs, n_all, top)
        # First among documents of one hash, so that no task ranks what all tasks found.
        found = _ranked(found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(RANKING_PARTS))), ["query", "part"], top)
        names = spark.createDataFrame(list(enumerate(asked)), f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")
        results = results.unionByName(_ranked(found.drop("rank"), ["query"], top).join(F.broadcast(names), "query").select(*results.columns))
    return results


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents closest to each benchmark item by their terms."""
    docs, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return search_documents(docs, items)
