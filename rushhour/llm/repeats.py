"""Find every window of a fixed length that starts earlier somewhere in the corpus.

A text is a sequence of tokens (bytes or words). Windows are ordered so that equal ones are
adjacent, each run by position: an order of suffixes as far as their first ``window`` tokens go.
There a suffix's longest previous factor reaches the window length exactly if the previous
smaller position stands in the same run, that is, if it is not the run's first.

To order all windows without shuffling them one by one, consecutive windows that share their
smallest anchor (a shorter window, by hash) travel as one run:

1. Each task orders the runs of its own texts; a run that repeats inside the task is settled there,
   so a passage with countless copies leaves a task once.
2. The others meet by anchor. Equal runs are settled; a lone anchor has no repeat.
3. An anchor that repeats is extended to twice its length, to the left and to the right. Every
   window of its run holds one of the two or both; those that hold one that is alone do not repeat.
4. Only what is left, at the edges of repeated passages, is cut into single windows, which meet
   by their own hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tokens hashed at once, and the longest stretch of one text among them: they bound a task's working arrays.
CHUNK_TOKENS = 1 << 16
PIECE_TOKENS = 1 << 18
# Rows that leave a task at once.
ROWS_AT_ONCE = 1 << 15
# A start holds the position in the text in its low bits, above them part of the text's hash, and on
# top whether the row has no id; such a row has a hash of its text for a document number.
START_BITS, TAG_BITS = 32, 30
NO_ID = 1 << START_BITS + TAG_BITS

# The low bits of a mark hold a place in a chunk, the others those of an anchor's hash.
_PLACE = np.uint64((1 << 24) - 1)
# Rows carry part of the anchor's hash, as their class tells windows apart; fewer bits shuffle less.
# The upper ones stand beside the class in a row, which leaves longer runs of zeros to compress.
_ANCHOR_BITS, _SINGLE_BITS = (np.uint64((1 << 64) - (1 << 64 - bits)) for bits in (40, 24))
_PART = 0xFFFF
_P1, _P2 = np.uint64(0x9E3779B185EBCA87), np.uint64(0xC2B2AE3D27D4EB4F)
_RUNS = "anchor long, class long, doc long, start long, windows long"
_SETTLED = "doc long, start long, windows long, open boolean"

Tokenizer = Callable[[str], np.ndarray]


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a * _P1
    out += b * _P2
    out ^= out >> np.uint64(31)
    return out


def _widen(hashes: np.ndarray, size: int, to: int) -> np.ndarray:
    """Hashes of all windows of ``to`` tokens from those of ``size`` tokens, doubling the length."""
    while size < to:
        step = min(size, to - size)
        hashes = _mix(hashes[:-step], hashes[step:])
        size += step
    return hashes


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def _runs_of(pieces: list[tuple[int, int, np.ndarray]], window: int, anchor: int, single: bool) -> pd.DataFrame:
    """Runs of windows in ``pieces``, each ``(doc, start, tokens)`` with at least ``window`` tokens.

    A run's windows share the place of their first smallest anchor, so none equals another.
    ``windows`` packs four parts of 16 bits: from the lowest, their number, the tokens from the first
    one to the anchor, and some of the anchor's hash as extended to the right and to the left.
    """
    lengths = np.array([len(p[2]) for p in pieces])
    anchors = _widen(np.concatenate([p[2] for p in pieces]), 1, anchor)
    longer = _widen(anchors, anchor, 2 * anchor)
    hashes = _widen(longer, 2 * anchor, window)
    marks = (anchors * _P1 & ~_PLACE) | np.arange(len(anchors), dtype=np.uint64)
    owner = _smallest(marks, window - anchor + 1) & _PLACE
    piece = np.repeat(np.arange(len(pieces)), lengths)[: len(hashes)]
    place = np.arange(len(hashes)) - (np.cumsum(lengths) - lengths)[piece]
    at = np.flatnonzero(place <= (lengths - window)[piece])
    owner, piece = owner[at], piece[at]
    first = np.arange(len(at)) if single else np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    count = np.diff(np.r_[first, len(at)])
    doc, start = (np.array([p[i] for p in pieces], np.int64)[piece[first]] for i in (0, 1))
    owner = owner[first].astype(np.int64)
    # An extension that leaves its text is in no window, whatever it is taken to be.
    left, right = ((longer[np.clip(owner - back, 0, len(longer) - 1)] >> np.uint64(49)).astype(np.int64) for back in (anchor, 0))
    return pd.DataFrame({
        "anchor": (anchors[owner] & (_SINGLE_BITS if single else _ANCHOR_BITS)).view(np.int64),
        "class": (_mix(hashes[at[first]], hashes[at[first] + count - 1]) + count.astype(np.uint64)).view(np.int64),
        "doc": doc, "start": start + place[at[first]], "windows": count if single else count | owner - at[first] << 16 | right << 32 | left << 48,
    })


def _as_before(runs: pd.DataFrame, columns: list[str]) -> np.ndarray:
    """True for each row that equals the one before it in ``columns``."""
    same = np.ones(len(runs), bool)
    same[:1] = False
    for values in (runs[c].to_numpy() for c in columns):
        same[1:] &= values[1:] == values[:-1]
    return same


def _in_order(found: list[pd.DataFrame]) -> tuple[pd.DataFrame, np.ndarray]:
    """The runs of ``found`` by class and position, and True for each that has an equal run before it.

    Rows that repeat id and text give the same run at the same position, which is kept once.
    ``found`` is emptied, so that memory does not hold the runs twice.
    """
    runs = pd.concat(found, ignore_index=True)
    found.clear()
    runs = runs.iloc[np.lexsort((runs["start"], runs["doc"], runs["start"] >= NO_ID, runs["class"], runs["anchor"]))]
    runs = runs[~_as_before(runs, ["anchor", "class", "doc", "start"])].reset_index(drop=True)
    return runs, _as_before(runs, ["anchor", "class"])


def _joined(covered: pd.DataFrame) -> pd.DataFrame:
    """Touching runs of a document as one; settled runs have a negative number of windows."""
    covered = covered.sort_values(["doc", "start"])
    doc, start, windows = (covered[c].to_numpy() for c in ("doc", "start", "windows"))
    windows = windows & _PART
    new = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] != (start + windows)[:-1])]) if len(doc) else []
    total = np.add.reduceat(windows, new) if len(doc) else windows
    return pd.DataFrame({"anchor": doc[new], "class": doc[new], "doc": doc[new], "start": start[new], "windows": -total})


def _in_parts(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    return (rows.iloc[i : i + ROWS_AT_ONCE] for i in range(0, len(rows), ROWS_AT_ONCE))


def _scan(pieces: Iterable[tuple[int, int, np.ndarray]], window: int, anchor: int, single: bool) -> Iterator[pd.DataFrame]:
    """Runs of one task: the first of each class, and settled stretches of the others."""
    found, chunk, size = [], [], 0
    for doc, start, tokens in pieces:
        for cut in range(0, len(tokens) - window + 1, PIECE_TOKENS):
            chunk.append((doc, start + cut, tokens[cut : cut + PIECE_TOKENS + window - 1]))
            size += len(chunk[-1][2])
            if size >= CHUNK_TOKENS:
                found.append(_runs_of(chunk, window, anchor, single))
                chunk, size = [], 0
    if chunk:
        found.append(_runs_of(chunk, window, anchor, single))
    if found:
        runs, repeated = _in_order(found)
        yield from _in_parts(_joined(runs[repeated]))
        runs = runs[~repeated]
        yield from _in_parts(runs.sort_values(["doc", "start"]))  # like rows together compress better


def _meets(anchor: np.ndarray, side: np.ndarray) -> np.ndarray:
    """True where another row has the same ``anchor`` and ``side``."""
    order = np.lexsort((side, anchor))
    same = (anchor[order][1:] == anchor[order][:-1]) & (side[order][1:] == side[order][:-1])
    met = np.zeros(len(anchor), bool)
    met[order[1:][same]] = met[order[:-1][same]] = True
    return met


def _settle_equal(batches: Iterator[pd.DataFrame], met: list) -> Iterator[pd.DataFrame]:
    """Windows settled before, then those of runs with an equal one before them.

    ``met`` receives the runs in order, and which of them these are.
    """
    found = [pd.DataFrame(columns=["anchor", "class", "doc", "start", "windows"], dtype="int64")]
    for batch in batches:
        settled = batch["windows"] < 0
        done = batch[settled]
        if len(done):
            yield pd.DataFrame({"doc": done["doc"], "start": done["start"], "windows": -done["windows"], "open": False})
        found.append(batch[~settled])
    runs, repeated = _in_order(found)
    met += [runs, repeated]
    equal = runs[repeated]
    yield from _in_parts(equal[["doc", "start"]].assign(windows=equal["windows"] & _PART, open=False))


def _settle_single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Single windows that met by their own hash: the repeated ones. Any other is alone, whatever its anchor meets."""
    return _settle_equal(batches, [])


def _settle(batches: Iterator[pd.DataFrame], window: int, length: int) -> Iterator[pd.DataFrame]:
    """Runs that met by anchor (``length`` tokens): repeated windows, and those still ``open``."""
    met: list = []
    yield from _settle_equal(batches, met)
    runs, repeated = met
    count, ahead, right, left = (runs["windows"].to_numpy() >> shift & _PART for shift in (0, 16, 32, 48))
    first, anchor, count, ahead = runs[~repeated], runs["anchor"].to_numpy()[~repeated], count[~repeated], ahead[~repeated]
    # Windows before ``low`` hold the anchor as extended to the left, those from ``high`` on to the right.
    low = np.where(_meets(anchor, left[~repeated]), 0, np.maximum(0, ahead - length + 1))
    high = np.where(_meets(anchor, right[~repeated]), count, np.minimum(count, ahead - window + 2 * length))
    yield from _in_parts(pd.DataFrame({"doc": first["doc"], "start": first["start"] + low, "windows": high - low, "open": True})[high > low])


def repeated_windows(docs: DataFrame, tokenize: Tokenizer, window: int, anchor: int) -> DataFrame:
    """``(row, text, repeats)`` for each row of ``docs``: the windows of its text that start earlier.

    ``row`` holds the other columns of ``docs``, which has ``doc_id`` and ``text``. Earlier means in a smaller ``doc_id``, or before in the same text; a null id comes last.
    ``repeats`` is an array of ``(start, windows)``: so many consecutive windows from ``start`` on,
    in any order, or null. ``tokenize`` gives a text's tokens as 64-bit hashes, and ``anchor`` is at
    most a third of ``window``. Rows that repeat both
    id and text count as one document; rows that repeat only the id, or have none, come in the order of a text hash.
    """
    part = F.shiftleft(F.xxhash64("text").bitwiseAND((1 << TAG_BITS) - 1), START_BITS)
    tag = part + F.when(F.col("doc_id").isNull(), F.lit(NO_ID)).otherwise(F.lit(0))
    doc = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.lit(1), "text"))
    row = F.struct(*[c for c in docs.columns if c != "text"])
    texts = docs.select(row.alias("row"), "text", doc.alias("doc"), tag.alias("tag"))

    def scan_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (r for b in batches for r in zip(b["doc"], b["tag"], b["text"]))
        return _scan(((doc, tag, tokenize(text)) for doc, tag, text in rows if text), window, anchor, False)

    def scan_open(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def pieces():
            for doc, tag, text, runs in (r for b in batches for r in zip(b["doc"], b["tag"], b["text"], b["runs"])):
                tokens = tokenize(text)
                for run in runs:
                    start = run["start"] - tag
                    # A copy, as a slice would keep all tokens of its text in memory.
                    yield doc, run["start"], tokens[start : start + run["windows"] + window - 1].copy()

        return _scan(pieces(), window, anchor, True)

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _settle(batches, window, anchor)

    def by_document(runs: DataFrame, name: str) -> DataFrame:
        tag = F.shiftleft(F.shiftright("start", START_BITS), START_BITS)
        return runs.groupBy("doc", tag.alias("tag")).agg(F.collect_list(F.struct("start", "windows")).alias(name)).hint("shuffle_hash")

    settled = texts.select("doc", "tag", "text").mapInPandas(scan_texts, _RUNS).repartition("anchor").mapInPandas(settle, _SETTLED)
    # All columns are kept, so that both joins read one and the same shuffle of the texts.
    asked = texts.join(by_document(settled.where("open"), "runs"), ["doc", "tag"])
    single = asked.mapInPandas(scan_open, _RUNS).repartition("class").mapInPandas(_settle_single, _SETTLED)
    repeats = settled.where("not open").unionByName(single).select("doc", "start", "windows")
    found = texts.join(by_document(repeats, "found"), ["doc", "tag"], "left")
    start = F.transform("found", lambda r: F.struct((r["start"] - F.col("tag")).alias("start"), r["windows"].alias("windows")))
    return found.select("row", "text", start.alias("repeats"))


def kept_tokens(length: int, repeats: Iterable | None, window: int) -> np.ndarray:
    """True for each token of a text that no repeated window covers."""
    edges = np.zeros(length + 1, np.int64)
    for r in () if repeats is None else repeats:
        edges[r["start"]] += 1
        edges[r["start"] + r["windows"] + window - 1] -= 1
    return np.cumsum(edges[:-1]) == 0
