"""Encode texts to sentencepiece ids, and decode them, for vocabularies made by merging pairs.

Such a vocabulary scores its pieces by the order in which they were merged. A text starts as single
characters; an agenda holds every adjacent pair that is a piece, and the best-scored pair is joined
first, the leftmost of equals. Where no piece continues after a word's end, words are encoded alone
and workers keep the ids of those they have seen. New words are merged together, with one row of the
agenda each; only long or rare ones need an agenda of their own. Each Arrow batch is checked against
the sentencepiece library.
"""

from __future__ import annotations

import codecs
import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
CACHED_WORDS = 1_000_000
CACHED_LENGTH = 64
BULK_LENGTH = 24
BULK_CHARACTERS = 1 << 20
NO_PAIR = np.iinfo(np.int32).max

codecs.register_error("mark each byte", lambda e: ("�" * (e.end - e.start), e.end))


def merge_pairs(word: str, ranks: dict[str, int]) -> list[str]:
    """``word`` as pieces: adjacent ones are joined while both together are in ``ranks``, lowest rank first, then leftmost."""
    size = len(word)
    agenda = [(ranks[word[i : i + 2]], i, i + 2) for i in range(size - 1) if word[i : i + 2] in ranks]
    heapify(agenda)
    ends, starts = list(range(1, size + 1)), list(range(-1, size))  # of the piece that starts, or ends, at a place
    while agenda:
        _, start, end = heappop(agenda)
        middle = ends[start]
        if middle < 0 or middle >= end or ends[middle] != end:
            continue  # one of the two has been joined with another neighbour
        ends[start], starts[end], ends[middle] = end, start, -1
        if start and word[starts[start] : end] in ranks:
            heappush(agenda, (ranks[word[starts[start] : end]], starts[start], end))
        if end < size and word[start : ends[end]] in ranks:
            heappush(agenda, (ranks[word[start : ends[end]]], start, ends[end]))
    pieces, start = [], 0
    while start < size:
        pieces.append(word[start : ends[start]])
        start = ends[start]
    return pieces


class PairTable:
    """Pairs of pieces that join to a piece, for merging many words at once."""

    def __init__(self, pieces: dict[str, int], ranks: dict[str, int]):
        splits = [(p[:k], p[k:], p) for p in pieces for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces]
        rows = np.array([(pieces[a] << 32 | pieces[b], ranks[p], pieces[p]) for a, b, p in splits], np.int64).reshape(-1, 3)
        self.keys, ranked, joined = np.r_[rows[rows[:, 0].argsort()], [[1 << 62, NO_PAIR, -1]]].T.copy()
        self.ranks, self.joined = ranked.astype(np.int32), joined.astype(np.int32)
        self.characters = np.full(0x110000, -1, np.int32)
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of each joined pair; ``NO_PAIR`` and -1 where there is none."""
        keys = (left.astype(np.int64) << 32) + right
        at = np.searchsorted(self.keys, keys)
        at[self.keys[at] != keys] = -1
        return self.ranks[at], self.joined[at]

    def merge(self, symbols: np.ndarray) -> np.ndarray:
        """:func:`merge_pairs` for each row of ids, which ends in one or more -1."""
        merged, rows = symbols.copy(), np.arange(len(symbols))
        agenda = self.find(symbols[:, :-1], symbols[:, 1:])[0]
        columns = np.arange(symbols.shape[1])
        while len(rows):
            at = agenda.argmin(axis=1)
            opened = agenda[np.arange(len(rows)), at] != NO_PAIR
            merged[rows[~opened]] = symbols[~opened]
            rows, symbols, agenda, at = rows[opened], symbols[opened], agenda[opened], at[opened]
            row = np.arange(len(rows))
            new = self.find(symbols[row, at], symbols[row, at + 1])[1]
            # The right one of the pair leaves its row, and what follows moves up.
            moved = np.minimum(columns + (columns > at[:, None]), columns[-1])
            symbols = np.take_along_axis(symbols, moved, axis=1)
            symbols[row, at] = new
            agenda = np.take_along_axis(agenda, np.minimum(moved[:, :-1], columns[-2]), axis=1)
            agenda[row, at] = self.find(new, symbols[row, at + 1])[0]
            inner = row[at > 0]
            agenda[inner, at[inner] - 1] = self.find(symbols[inner, at[inner] - 1], new[inner])[0]
        return merged


class WordIds(dict):
    """Ids of each word as 32-bit integers in bytes; a bounded number of words is kept."""

    def __init__(self, library: SentencePieceProcessor):
        super().__init__()
        numbers = range(library.get_piece_size())
        self.pieces = {
            library.id_to_piece(i): i
            for i in numbers
            if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))
        }
        scores = {piece: -library.get_score(i) for piece, i in self.pieces.items()}
        rank = {score: place for place, score in enumerate(sorted(set(scores.values())))}
        self.ranks = {piece: rank[score] for piece, score in scores.items()}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.unknown = library.unk_id()
        self.has_bytes = library.is_byte(self.bytes[0])
        self.pairs = PairTable(self.pieces, self.ranks)

    def learn(self, words: set[str]) -> None:
        """Add short words together; those with characters outside the vocabulary are left for later."""
        if len(self) > CACHED_WORDS:
            self.clear()
        new = [w for w in words if len(w) <= BULK_LENGTH and w not in self]
        codes = np.frombuffer("".join(new).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, new), np.int64, len(new))
        inside = np.arange(BULK_LENGTH + 1) < lengths[:, None]
        symbols = np.full(inside.shape, -1, np.int32)
        symbols[inside] = self.pairs.characters[codes]
        known = ((symbols >= 0) == inside).all(axis=1)
        merged = self.pairs.merge(symbols[known])
        ends = np.cumsum((merged >= 0).sum(axis=1)) * 4
        ids = merged[merged >= 0].tobytes()
        start = 0
        for word, end in zip(compress(new, known), ends.tolist()):
            self[word] = ids[start:end]
            start = end

    def __missing__(self, word: str) -> bytes:
        ids = []
        for piece in merge_pairs(word.replace(" ", SPACE), self.ranks):
            if piece in self.pieces:
                ids.append(self.pieces[piece])
            elif self.has_bytes:
                ids += [self.bytes[b] for b in piece.encode()]
            elif ids[-1:] != [self.unknown]:
                ids.append(self.unknown)
        found = np.array(ids, np.int32).tobytes()
        if len(word) <= CACHED_LENGTH:
            self[word] = found
        return found


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Pattern of words that can be encoded alone, as no piece spans their ends.

    A word is a run of spaces, then of marks, then of letters, each possibly empty; line breaks stand alone.
    """
    pairs = {(a, b) for piece in pieces for a, b in zip(piece, piece[1:])}
    if any(a != SPACE == b or "\n" in (a, b) for a, b in pairs):
        return re.compile(r"(?s).+")
    # After a letter that some piece continues with a mark, the word goes on.
    tied = re.escape("".join(sorted({a for a, b in pairs if re.match(r"\w", a) and not re.match(r"\w", b)})))
    more = rf"(?:(?<=[{tied}])[^\w \n]+\w*)*" if tied else ""
    return re.compile(rf" *[^\w \n]*\w+{more}| *[^\w \n]+| +|\n")


class PieceCodec:
    """Encoder and decoder for one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        self.words = WordIds(self.library)
        self.cut = word_pattern(self.words.pieces)
        size = self.library.get_piece_size()
        self.texts = [b"" if self.library.is_control(i) else self.library.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        self.spaced = {i for i, text in enumerate(self.texts) if text.startswith(b" ")}
        self.texts[self.words.unknown] = " ⁇ ".encode()
        if self.words.has_bytes:
            for value, i in enumerate(self.words.bytes):
                self.texts[i] = bytes([value])

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as 32-bit integers; none for an empty text."""
        waiting, characters = [], 0
        for text in texts:
            waiting.append(self.cut.findall(" " + text.replace(SPACE, " ")) if text else [])
            characters += len(text)
            if characters >= BULK_CHARACTERS:
                yield from self._encode_words(waiting)
                waiting, characters = [], 0
        yield from self._encode_words(waiting)

    def _encode_words(self, texts: list[list[str]]) -> Iterator[bytes]:
        self.words.learn(set().union(*texts))
        return (b"".join(map(self.words.__getitem__, words)) for words in texts)

    def decode(self, ids: list[int]) -> str:
        """Text of ``ids``, without the space that encoding puts first; bytes that are no UTF-8 become U+FFFD each."""
        text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "mark each byte")
        return text[1:] if next(filter(self.texts.__getitem__, ids), None) in self.spaced else text


_codecs: dict[str, PieceCodec] = {}


def _encode_batch(codec: PieceCodec, texts: pa.Array) -> pa.Array:
    """Struct of ids, decoded text and whether the library had to correct them, for each text."""
    ids, decoded, corrected = [], [], []
    texts = [text or "" for text in texts.to_pylist()]
    for text, own in zip(texts, codec.encode(texts)):
        expected = codec.library.encode_as_numpy(text)
        plain = expected.tolist()
        back, expected_back = codec.decode(plain), codec.library.decode(plain)
        corrected.append(own != expected.tobytes() or back != expected_back)
        ids.append(expected.tobytes() if corrected[-1] else own)
        decoded.append(expected_back)
    ends = np.cumsum([0, *(len(i) // 4 for i in ids)], dtype=np.int64)
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(ids))])
    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
    return pa.StructArray.from_arrays([lists, pa.array(decoded, pa.string()), pa.array(corrected, pa.bool_())], ["ids", "decoded", "corrected"])


def piece_encoding(spark: SparkSession, text: str | Column, model_file: str) -> Column:
    """``(ids, decoded, corrected)`` of a text column under a sentencepiece model file of the merge type.

    No begin or end ids are added; null and empty texts have no ids and decode to an empty text. Where
    the library disagrees with the agenda, its ids and text are returned and ``corrected`` is true.
    """
    with open(model_file, "rb") as file:
        content = file.read()
    name = hashlib.sha256(content).hexdigest()
    model = spark.sparkContext.broadcast(content)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if name not in _codecs:  # kept by the worker for its later tasks
            _codecs[name] = PieceCodec(model.value)
        for texts in batches:
            yield _encode_batch(_codecs[name], texts)

    encode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode, "ids array<int>, decoded string, corrected boolean")(text)


def document_piece_digest(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Number of ids of every document, and digests of its ids and of the text they decode to.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    coded = docs.select("doc_id", piece_encoding(spark, "text", path).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("coded.ids", ","), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        "coded.corrected",
    )
