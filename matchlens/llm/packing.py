"""Pack documents into training windows of several context sizes.

Documents are turned into token ids, ended by an end mark, and routed to the
shortest context size that holds them; longer ones first give away full windows.
Sizes are then packed from long to short. Each window starts with a document of
its own size. Its gap is filled with whole documents of shorter sizes, the
longest that fit first, and closed by cutting one. So every window is exactly
full, but for the rest at the end of a partition. Windows of one size are dealt
into step groups of equal tokens, balanced by their attention cost.

Each partition is packed in one pass without a shuffle, a few million tokens at
a time. NULL and empty texts consist of the end mark alone; repeated rows are
packed as documents of their own.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from matchlens.llm.text_stats import words

#: Context sizes from long to short; all powers of two.
WINDOWS = (4096, 2048, 1024, 512, 256)
END_ID = 2
STEP_TOKENS = 65_536
BLOCK_TOKENS = 4_000_000
CACHED_WORDS = 2_000_000
_TEXT_BLOCK = 2_000_000

Piece = tuple[int, int, int]  # document, first token, tokens
SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
    "window_tokens int, step_id long"
)


class WordEncoder:
    """Token ids of texts for a tokenizer that never joins words across white space.

    Encodes each distinct word once and looks it up from then on. The table is
    emptied when it holds ``max_words`` words.
    """

    def __init__(self, path: str, max_words: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        self.tokenizer, self.max_words = Tokenizer.from_file(path), max_words
        self._clear()

    def _clear(self) -> None:
        self.known: dict[bytes, int] = {b"": 0}  # the first word is empty and has no ids
        self.starts, self.ids, self.used = np.zeros(1 << 16, np.int64), np.zeros(1 << 18, np.uint32), 0

    def _add(self, tokens: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        n, at = len(self.known), self.used
        while n + len(tokens) + 1 > len(self.starts):
            self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
        while at + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[at : at + len(ids)] = ids
        self.starts[n + 1 : n + 1 + len(tokens)] = at + ends
        self.known.update(zip(tokens, range(n, n + len(tokens))))
        self.used += len(ids)

    def _learn(self, tokens: list[bytes]) -> None:
        found = self.tokenizer.encode(list(map(_decoded, tokens)), is_pretokenized=True, add_special_tokens=False)
        # word_ids are ascending; a word that gives no ids ends where the one before it ends.
        ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(tokens)), side="right")
        self._add(tokens, np.array(found.ids, np.uint32), ends)

    def _gather(self, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of known words end to end, and where each word ends."""
        lengths = self.starts[index + 1] - self.starts[index]
        ends = np.cumsum(lengths)
        return self.ids[np.repeat(self.starts[index] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)], ends

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [words(x) for x in texts]
        tokens = [w for x in split for w in x]
        if len(self.known) > self.max_words:
            self._clear()
        index = np.fromiter(map(self.known.get, tokens, repeat(-1)), np.int64, len(tokens))
        if len(new := np.flatnonzero(index < 0)):
            missing = [tokens[i] for i in new]
            self._learn_words(list(dict.fromkeys(missing)))
            index[new] = np.fromiter(map(self.known.__getitem__, missing), np.int64, len(missing))
        ids, ends = self._gather(index)
        borders = np.cumsum([len(x) for x in split])
        return np.split(ids, np.r_[0, ends][borders[:-1]])

    def _learn_words(self, missing: list[bytes]) -> None:
        """Learn words; those that are a plain word and a stop, or differ in case, are put together from known parts."""
        parts = {
            w: (m[1].lower().encode(), m[2].encode()) for w, m in zip(missing, map(_PLAIN.fullmatch, map(_decoded, missing))) if m
        }
        plain = dict.fromkeys(p for x in parts.values() for p in x if p not in self.known)
        whole = [w for w in missing if w not in parts and w not in plain]
        if fresh := [*plain, *whole]:
            self._learn(fresh)
        rest = [w for w in parts if w not in self.known]
        if rest:
            index = np.fromiter((self.known[p] for w in rest for p in parts[w]), np.int64, 2 * len(rest))
            ids, ends = self._gather(index)
            self._add(rest, ids, ends[1::2])


# Letters whose case and normal form do not depend on what stands around them, and a stop or comma.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


def _decoded(word: bytes) -> str:
    return word.decode("utf-8", "replace")


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, kept between tasks."""
    return WordEncoder(path)


def pack(pieces: list[Piece], windows: tuple[int, ...] = WINDOWS, finish: bool = True) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Full windows as ``(size, pieces)``, and the pieces left over, fewer tokens than the longest window.

    With ``finish``, the rest is laid end to end into windows of ever shorter
    sizes, and only the last of them is not full.
    """
    out: list[tuple[int, list[Piece]]] = []
    shelves: dict[int, list[Piece]] = {w: [] for w in windows}
    left = 0

    def shelve(piece: Piece) -> None:
        shelves[next(w for w in reversed(windows) if w >= piece[2])].append(piece)

    for doc, start, length in pieces:
        while length >= windows[0]:
            out.append((windows[0], [(doc, start, windows[0])]))
            start, length = start + windows[0], length - windows[0]
        if length:
            shelve((doc, start, length))
            left += length
    for size in windows:
        while shelves[size] and left >= size:
            inside, gap = [shelves[size].pop()], size
            gap -= inside[0][2]
            while gap:
                fits = next((w for w in windows if w <= gap and shelves[w]), None)
                doc, start, length = shelves[fits or next(w for w in reversed(windows) if shelves[w])].pop()
                if length > gap:
                    shelve((doc, start + gap, length - gap))
                    length = gap
                inside.append((doc, start, length))
                gap -= length
            out.append((size, inside))
            left -= size
    rest = [p for w in windows for p in shelves[w]]
    while finish and rest:
        size = next((w for w in windows if w <= left), windows[0])
        inside, gap = [], size
        while rest and gap:
            doc, start, length = rest.pop(0)
            if length > gap:
                rest.insert(0, (doc, start + gap, length - gap))
                length = gap
            inside.append((doc, start, length))
            gap -= length
        out.append((size, inside))
        left -= size - gap
    return out, rest


def step_groups(packed: list[tuple[int, list[Piece]]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A step number for each window: windows of one size, equally many tokens, similar attention cost."""
    steps, first = [0] * len(packed), 0
    for size in sorted({w for w, _ in packed}, reverse=True):
        own = [i for i, (w, _) in enumerate(packed) if w == size]
        own.sort(key=lambda i: -sum(p[2] ** 2 for p in packed[i][1]))
        n = -(-len(own) * size // step_tokens)
        for k, i in enumerate(own):  # dealt back and forth, so that no group gets all the costly ones
            steps[i] = first + (k % n if k // n % 2 == 0 else n - 1 - k % n)
        first += n
    return steps


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts, a limited number of characters at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= _TEXT_BLOCK:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _pack_partition(batches: Iterator[pa.RecordBatch], path: str, windows: tuple[int, ...], end_id: int) -> Iterator[pa.RecordBatch]:
    base = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 40
    n_windows = n_steps = n_docs = 0
    tokens: dict[int, tuple[int | None, np.ndarray]] = {}
    waiting: list[Piece] = []

    def packed(finish: bool) -> pa.RecordBatch:
        nonlocal n_windows, n_steps, waiting, tokens
        full, waiting = pack(waiting, windows, finish)
        steps = step_groups(full)
        rows = []
        for (size, pieces), step in zip(full, steps):
            offset = 0
            for doc, start, length in pieces:
                doc_id, ids = tokens[doc]
                rows.append((doc_id, start, length, zlib.crc32(ids[start : start + length]), len(ids), base + n_windows, offset, size, base + n_steps + step))
                offset += length
            n_windows += 1
        n_steps += max(steps, default=-1) + 1
        tokens = {doc: tokens[doc] for doc, _, _ in waiting}
        types = [pa.int64()] * 7 + [pa.int32(), pa.int64()]
        names = [x.split()[0] for x in SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * len(types), types)], names=names)

    size = 0
    for doc_ids, texts in _texts(batches):
        for doc_id, ids in zip(doc_ids, encoder(path).encode(texts)):
            tokens[n_docs] = doc_id, np.append(ids, np.uint32(end_id)).astype("<u4")
            waiting.append((n_docs, 0, len(ids) + 1))
            n_docs, size = n_docs + 1, size + len(ids) + 1
        if size >= BLOCK_TOKENS:
            yield packed(finish=False)
            size = 0
    yield packed(finish=True)


def packed_pieces(docs: DataFrame, tokenizer_path: str | None = None, windows: tuple[int, ...] = WINDOWS, end_id: int = END_ID) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in which window.

    ``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, window_tokens, step_id)``.
    ``tokenizer_path`` is a tokenizer file that splits at white space; by default
    ``word_bpe_49k.json`` in the folder named by ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _pack_partition(batches, path, windows, end_id), SCHEMA)
