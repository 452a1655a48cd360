"""Packing tokenised documents into sequences of equal length with next to no padding.

Documents are cut where a sequence is full. What is left of each, shorter than a sequence, is dealt
to windows by Karmarkar-Karp differencing; a window that comes out too long or too short is then
evened out by a cut. Each task packs its own documents as they stream by, so nothing is shuffled
and memory does not grow with the input; it leaves at most one sequence that is not full.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

CAPACITY = 2048
END_ID = 1
# Windows that differencing balances at a time.
WINDOWS = 32
# Texts of about this size are encoded together, so that words they share are encoded once.
BYTES_AT_ONCE = 1 << 23
TOKENIZER_FILE = "word_bpe_49k.json"


class TextEncoder:
    """Token ids of texts, as the tokenizer gives them.

    The tokenizer drops white space and never joins what it separates, so a text's ids are those of
    its words in turn, and words that many texts share are encoded once. Words of Latin letters, with or
    without punctuation after them, need none of the tokenizer's normalising and go straight to its byte
    pairs; a space stands there for the mark of a word's end.
    """

    # No apostrophes, which the tokenizer may join to letters.
    LETTER, PUNCTUATION = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]", r"[!-&(-/:-@\[-`{-~]"
    PLAIN = f"^(?:{LETTER}+{PUNCTUATION}*|{PUNCTUATION}+)$"

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.own_marks = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()) or "$^"
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        # The file writes bytes as printable characters: most as themselves, the others from U+0100 on.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = sorted(set(range(256)) - set(printable))
        byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}

        def content(token: str) -> bytes:
            bare = token.removesuffix("</w>")
            return bytes(map(byte_of.__getitem__, bare)) + (b" " if bare != token else b"")

        vocabulary, merges = model["vocab"], [one + other for one, other in model["merges"]]
        # What ends a word is joined first, then pairs in the order of the file.
        ids = {content(char + "</w>"): vocabulary[char + "</w>"] for char in byte_of}
        ids |= {bytes([b]): vocabulary[char] for char, b in byte_of.items()}
        ids |= {content(token): vocabulary[token] for token in merges}
        self.pairs = tiktoken.Encoding("words", pat_str="[^ ]+ ", special_tokens={},
                                       mergeable_ranks={token: rank for rank, token in enumerate(ids)})
        self.ids = np.array(list(ids.values()), "<u4")
        self.ends = np.array([token.endswith(b" ") for token in ids])

    def plain_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that match PLAIN, and how many each has."""
        spaced = pc.utf8_ltrim(pc.replace_substring_regex(pc.utf8_lower(words), f"({self.PUNCTUATION}+)$", r" \1"), " ")
        parts = 1 + pc.count_substring(spaced, " ").to_numpy()
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(spaced)], pa.int32()), spaced), " ")
        tokens = self.pairs.encode_to_numpy(joined[0].as_py() + " ")
        ends = np.flatnonzero(self.ends[tokens])[np.cumsum(parts) - 1] + 1
        return self.ids[tokens], np.diff(ends, prepend=0)

    def other_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], "<u4"), np.array([len(ids) for ids in found], np.int64)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; none may be null."""
        marked = pc.match_substring_regex(texts, self.own_marks)
        split = pc.ascii_split_whitespace(pc.if_else(marked, "", texts))
        words = split.flatten().dictionary_encode()
        which, words = words.indices.to_numpy(), words.dictionary
        is_plain = pc.match_substring_regex(words, self.PLAIN)
        plain, plain_sizes = self.plain_words(words.filter(is_plain))
        other, other_sizes = self.other_words(words.filter(pc.invert(is_plain)).to_pylist())
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        sizes, starts = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        sizes[is_plain], sizes[~is_plain] = plain_sizes, other_sizes
        starts[is_plain] = np.cumsum(plain_sizes) - plain_sizes
        starts[~is_plain] = len(plain) + np.cumsum(other_sizes) - other_sizes
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        places = np.repeat(starts[which] - ends[:-1], sizes[which]) + np.arange(ends[-1])
        found = np.split(np.concatenate([plain, other])[places], ends[split.offsets.to_numpy()][1:-1])
        for at in np.flatnonzero(marked.to_numpy(zero_copy_only=False)):
            found[at] = self.other_words([texts[int(at)].as_py()])[0]
        return found[: len(texts)]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder for each Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)


@dataclass
class Piece:
    """A run of a document's ids: ``start`` counts the ids before it, ``total`` all ids of the document."""

    doc: object
    start: int
    ids: memoryview
    total: int

    def __len__(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc, self.start, self.ids[: 4 * length], self.total),
                Piece(self.doc, self.start + length, self.ids[4 * length:], self.total))


def balance(lengths: list[int], windows: int) -> list[list[int]]:
    """Karmarkar-Karp multiway differencing: item numbers of each window, with near-equal sums.

    Every item starts as a partition of its own. The two partitions with the largest spread are
    merged, the fullest window of one with the emptiest of the other, until one is left.
    """
    heap = []
    for item, length in enumerate(lengths):
        sums = [(0, ())] * (windows - 1) + [(length, (item,))]
        heap.append((-length, item, sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, item, one = heapq.heappop(heap)
        _, _, other = heapq.heappop(heap)
        merged = sorted(((a[0] + b[0], (a[1], b[1])) for a, b in zip(one, reversed(other))), key=lambda w: w[0])
        least = merged[0][0]
        heapq.heappush(heap, (least - merged[-1][0], item, [(size - least, items) for size, items in merged]))

    def flat(items: tuple) -> list[int]:
        found, open_ = [], [items]
        while open_:
            part = open_.pop()
            if isinstance(part, int):
                found.append(part)
            else:
                open_.extend(part)
        return found

    return [flat(items) for _, items in heap[0][2]]


def fill_windows(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows of exactly ``capacity`` ids, and the pieces left over (less than one window).

    There are as many windows as the ids need, one more whenever they exceed the capacity. After
    balancing, the emptiest window and what others hold above the capacity top up the rest.
    """
    count = -(-sum(map(len, pieces)) // capacity)
    windows = [[pieces[i] for i in items] for items in balance([len(p) for p in pieces], count)]
    windows.sort(key=lambda w: -sum(map(len, w)))
    spare = windows.pop()
    for window in windows:
        window.sort(key=len)
        excess = sum(map(len, window)) - capacity
        while excess > 0:
            last = window.pop()
            if len(last) > excess:
                kept, last = last.cut(len(last) - excess)
                window.append(kept)
            excess -= len(last)
            spare.append(last)
    full = []
    for window in windows:
        room = capacity - sum(map(len, window))
        while room > 0 and spare:
            piece = spare.pop()
            if len(piece) > room:
                piece, rest = piece.cut(room)
                spare.append(rest)
            window.append(piece)
            room -= len(piece)
        full.append(window)
    return full, spare


def pack(documents: Iterator[tuple[object, bytes]], capacity: int = CAPACITY) -> Iterator[list[Piece]]:
    """Sequences of pieces from (document, ids) pairs; all but the last hold exactly ``capacity`` ids."""
    waiting, size = [], 0
    for doc, ids in documents:
        view, total = memoryview(ids), len(ids) // 4
        whole = total - total % capacity
        for start in range(0, whole, capacity):
            yield [Piece(doc, start, view[4 * start: 4 * (start + capacity)], total)]
        if total > whole:
            # The copy lets go of the full sequences of a long document.
            waiting.append(Piece(doc, whole, memoryview(bytes(view[4 * whole:])), total))
            size += total - whole
        if size >= WINDOWS * capacity:
            full, waiting = fill_windows(waiting, capacity)
            yield from full
            size = sum(map(len, waiting))
    if size > capacity:
        full, waiting = fill_windows(waiting, capacity)
        yield from full
    if waiting:
        yield waiting


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, text: str = "text", doc_id: str = "doc_id",
                   capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit integers. Every document ends
    with END_ID, so a null or empty text is one id long. A document of any length is cut into as many
    pieces as it needs. Null and repeated ids keep their rows apart by the pieces' places; other
    columns are ignored, and an empty table gives no rows. ``tokenizer_dir`` (default: the variable
    TOKENIZER_DIR) must hold TOKENIZER_FILE on every executor.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    id_type = docs.schema[doc_id].dataType.simpleString()
    end = np.array([END_ID], "<u4").tobytes()

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def encoded() -> Iterator[tuple[object, bytes]]:
            for batch in batches:
                texts = pc.fill_null(batch.column(1), "")
                places = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BYTES_AT_ONCE
                starts = np.flatnonzero(np.diff(places, prepend=-1)).tolist()
                for start, stop in zip(starts, [*starts[1:], len(texts)]):
                    ids = encoder(path).encode(texts.slice(start, stop - start))
                    for doc, content in zip(batch.column(0).slice(start, stop - start).to_pylist(), ids):
                        yield doc, content.tobytes() + end

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else [()] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        rows, sequence = [], TaskContext.get().partitionId() << 33
        for pieces in pack(encoded(), capacity):
            offset = 0
            for piece in pieces:
                rows.append((piece.doc, piece.start, len(piece), bytes(piece.ids), piece.total, sequence, offset))
                offset += len(piece)
            sequence += 1
            if len(rows) >= 2000:
                yield table(rows)
                rows = []
        yield table(rows)

    from pyspark.sql.pandas.types import to_arrow_type
    fields = [("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()),
              ("sequence_id", pa.int64()), ("offset", pa.int64())]
    schema = pa.schema([("doc_id", to_arrow_type(docs.schema[doc_id].dataType)), *fields])
    return docs.select(doc_id, text).mapInArrow(
        pack_partition, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, "
                        "sequence_id long, offset long")
