"""Align the tokens of two tokenizers over the same texts.

Tokens are rows and bytes are columns of two 0/1 matrices in compressed row form.
Their product A·Bᵀ, computed row by row, links the tokens that overlap and counts the
bytes they share. Where tokens of both sides end together, the text falls into groups;
the product of the two token-by-group matrices links all tokens that share a group.

Neither tokenizer here joins a word to a space after it, so texts are cut there and each
distinct part is aligned once and looked up from then on.

Two tokens that end together are a suffix one of the other. The vocabularies therefore
bound the pairs that can ever be linked, whatever the size of the corpus: a few hundred
thousand. That is all that is counted across the corpus and sent back to every task.

NULL and empty texts, and texts whose bytes a tokenizer does not give back, have no
tokens. Repeated rows and rows without an id count as texts of their own.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlens.workspace import materialize

FIRST, SECOND = "byte_bpe_50k", "piece_bpe_32k.model"
#: How the first tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PARTS = 500_000
_TEXT_BLOCK = 2_000_000
_ROWS_OUT = 2_000
# From the spaces before a word to the last character before the next space.
_PART = re.compile(r"\s*\S+(?:[^\S ]\s*\S+)*(?:\s+\Z)?|\s+")


class Rows(NamedTuple):
    """A sparse matrix by rows: the columns of row i are ``columns[starts[i]:starts[i + 1]]``; ``values`` lie beside them."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int


def incidence(starts: np.ndarray, columns: np.ndarray, width: int) -> Rows:
    """A matrix of ones."""
    return Rows(starts, columns, np.ones(len(columns), np.int64), width)


def transposed(m: Rows) -> Rows:
    order = np.argsort(m.columns, kind="stable")
    rows = np.repeat(np.arange(len(m.starts) - 1), np.diff(m.starts))
    return Rows(np.r_[0, np.cumsum(np.bincount(m.columns, minlength=m.width))], rows[order], m.values[order], len(m.starts) - 1)


def product(a: Rows, b: Rows) -> Rows:
    """A·B: each row is the sum of the rows of ``b`` that the row of ``a`` names, weighted by its values."""
    lengths = np.diff(b.starts)[a.columns]
    ends = np.cumsum(lengths)
    taken = np.repeat(b.starts[a.columns] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
    row = np.repeat(np.repeat(np.arange(len(a.starts) - 1), np.diff(a.starts)), lengths)
    cells, cell = np.unique(row * max(b.width, 1) + b.columns[taken], return_inverse=True)
    values = np.bincount(cell, weights=np.repeat(a.values, lengths) * b.values[taken], minlength=len(cells)).astype(np.int64)
    rows, columns = np.divmod(cells, max(b.width, 1))
    return Rows(np.r_[0, np.cumsum(np.bincount(rows, minlength=len(a.starts) - 1))], columns, values, b.width)


class Alignment(NamedTuple):
    """Links ``(first token, second token, shared bytes)``, those among them that end together, and the tokens of each group."""

    links: np.ndarray
    ending: np.ndarray
    groups: tuple[Rows, Rows]

    def shared_group(self) -> Rows:
        """For each first token the second tokens of its group."""
        return product(transposed(self.groups[0]), self.groups[1])


def align(first: np.ndarray, second: np.ndarray) -> Alignment:
    """Align two ways to cut the same bytes, given as token lengths of at least one byte."""
    ends = np.cumsum(first), np.cumsum(second)
    a, b = (incidence(np.r_[0, e], np.arange(e[-1] if len(e) else 0), int(e[-1]) if len(e) else 0) for e in ends)
    overlap = product(a, transposed(b))
    i = np.repeat(np.arange(len(first)), np.diff(overlap.starts))
    links = np.stack([i, overlap.columns, overlap.values], axis=1)
    ending = ends[0][i] == ends[1][overlap.columns]
    # A group ends where two linked tokens do.
    cuts = ends[0][i[ending]]
    groups = tuple(transposed(incidence(np.arange(len(e) + 1), np.searchsorted(cuts, e), len(cuts))) for e in ends)
    return Alignment(links, links[ending, :2], groups)


class Tokenizers:
    """Two tokenizers and the bytes of their tokens.

    ``folder`` holds the rank file and the split vocabulary of the first, and the model of the second.
    """

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken

        with open(os.path.join(folder, f"{FIRST}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.first = tiktoken.Encoding(FIRST, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, SECOND))
        self.first_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.first_bytes[rank] = token
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(re.search("[^▁]▁", x) for x in names):
            raise ValueError(f"{SECOND} joins words to the space after them")
        self.second_bytes = [bytes([int(x[3:5], 16)]) if self.second.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        for i in range(len(names)):
            if self.second.is_control(i) or self.second.is_unknown(i):
                self.second_bytes[i] = b""
        self.pairs = self._pairs()

    def _pairs(self) -> np.ndarray:
        """All pairs of ids that can end together, as ``first * len(second) + second``, ascending."""
        n, found = len(self.second_bytes), set()
        for own, other, code in ((self.first_bytes, self.second_bytes, lambda i, j: i * n + j), (self.second_bytes, self.first_bytes, lambda i, j: j * n + i)):
            ids: dict[bytes, list[int]] = {}
            for j, token in enumerate(other):
                ids.setdefault(token, []).append(j)
            ids.pop(b"", None)
            found.update(code(i, j) for i, token in enumerate(own) for k in range(len(token)) for j in ids.get(token[k:], ()))
        return np.array(sorted(found), np.int64)


@lru_cache(maxsize=1)
def tokenizers(folder: str) -> Tokenizers:
    """One pair of tokenizers per Python process."""
    return Tokenizers(folder)


class Aligned(NamedTuple):
    """An aligned text: its groups as text, counts of tokens and groups, and the pairs that end together."""

    groups: str
    n_first: int
    n_second: int
    n_groups: int
    pairs: np.ndarray


_NOTHING = Aligned("", 0, 0, 0, np.zeros(0, np.int32))


class PartAligner:
    """Aligns texts part by part, each distinct part once, until ``max_parts`` are known and forgotten again."""

    def __init__(self, tokens: Tokenizers, max_parts: int = CACHED_PARTS):
        self.tokens, self.max_parts = tokens, max_parts
        self.lengths = [np.array(list(map(len, x)), np.int64) for x in (tokens.first_bytes, tokens.second_bytes)]
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        # Per part the tokens of both sides and the groups; a part that a tokenizer does not give back has none.
        self.counts, self.pairs = np.zeros((0, 3), np.int64), np.zeros(0, np.int32)

    def _encoded(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of parts laid end to end, or None if a tokenizer does not give their bytes back."""
        text = "".join(parts)
        a = np.array(self.tokens.first.encode_ordinary(text), np.int64)
        # The second tokenizer puts the space before a text by itself.
        b = np.array(self.tokens.second.encode(text[1:], num_threads=1), np.int64)
        given_back = [b"".join(map(names.__getitem__, ids.tolist())) for names, ids in ((self.tokens.first_bytes, a), (self.tokens.second_bytes, b))]
        return (a, b) if given_back == [text.encode("utf-8", "surrogatepass")] * 2 else None

    def _learn(self, parts: list[str]) -> None:
        """Align parts laid end to end, in one matrix."""
        encoded = self._encoded(parts)
        if encoded is None and len(parts) > 1:
            self._learn(parts[: len(parts) // 2])
            self._learn(parts[len(parts) // 2 :])
            return
        self.known.update(zip(parts, range(len(self.known), len(self.known) + len(parts))))
        if encoded is None:
            self.groups.append("")
            self.counts = np.concatenate([self.counts, np.zeros((1, 3), np.int64)])
            return
        a, b = encoded
        aligned = align(self.lengths[0][a], self.lengths[1][b])
        # Both sides end where a part does, so each part has tokens and groups of its own.
        part_ends = np.cumsum([len(x.encode("utf-8", "surrogatepass")) for x in parts])
        token_ends = [np.searchsorted(np.cumsum(n[ids]), part_ends, side="right") for n, ids in zip(self.lengths, (a, b))]
        ends = np.stack([*token_ends, np.searchsorted(aligned.ending[:, 0], token_ends[0])], axis=1)
        n = len(self.tokens.second_bytes)
        pairs = np.searchsorted(self.tokens.pairs, a[aligned.ending[:, 0]] * n + b[aligned.ending[:, 1]]).astype(np.int32)
        named = self._named_groups(a, b, aligned.groups)
        borders = [0, *(ends[:, 0] + ends[:, 1]).tolist()]
        self.groups += ["".join(named[i:j]) for i, j in zip(borders, borders[1:])]
        self.counts, self.pairs = np.concatenate([self.counts, np.diff(ends, axis=0, prepend=0)]), np.concatenate([self.pairs, pairs])

    @staticmethod
    def _named_groups(a: np.ndarray, b: np.ndarray, groups: tuple[Rows, Rows]) -> list[str]:
        """The ids group by group, first side first, each with the mark that follows it: ``a,a|b,b;``."""
        sizes = np.stack([np.diff(g.starts) for g in groups], axis=1)
        order = np.argsort(np.concatenate([np.repeat(np.arange(len(sizes)) * 2 + k, sizes[:, k]) for k in (0, 1)]), kind="stable")
        ids = np.concatenate([a[groups[0].columns], b[groups[1].columns]])[order]
        marks = np.zeros(len(ids), np.int64)
        marks[np.cumsum(sizes.ravel()) - 1] = np.tile([1, 2], len(sizes))
        return [f"{i}{',|;'[m]}" for i, m in zip(ids.tolist(), marks.tolist())]

    def align(self, texts: list[str | None]) -> Iterator[Aligned]:
        """The alignment of each whole text."""
        split = [_PART.findall(f" {x}") if x else [] for x in texts]
        if len(self.known) > self.max_parts:
            self._forget()
        new = dict.fromkeys(p for parts in split for p in parts if p not in self.known)
        # White space at the end of a text would join the next part.
        closed = [p for p in new if not p[-1].isspace()]
        if closed:
            self._learn(closed)
        for part in new:
            if part[-1].isspace():
                self._learn([part])
        pair_ends = np.cumsum(self.counts[:, 2])
        for parts in split:
            index = list(map(self.known.__getitem__, parts))
            counts = self.counts[index]
            if not index or not counts[:, 2].all():
                yield _NOTHING
                continue
            n = counts[:, 2]
            ends = np.cumsum(n)
            pairs = self.pairs[np.repeat(pair_ends[index] - ends, n) + np.arange(ends[-1])]
            yield Aligned("".join(map(self.groups.__getitem__, index))[:-1], *counts.sum(axis=0).tolist(), pairs)


@lru_cache(maxsize=1)
def _aligner(folder: str) -> PartAligner:
    return PartAligner(tokenizers(folder))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str | None]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids.append(doc_id)
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= _TEXT_BLOCK or len(ids) >= _ROWS_OUT:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs binary"


def _aligned(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _blocks(batches):
            rows = [(i, p.n_first, p.n_second, p.n_groups, hashlib.sha256(p.groups.encode()).hexdigest() if p.groups else "", p.pairs.tobytes()) for i, p in zip(ids, _aligner(folder).align(texts))]
            types = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[x.split()[0] for x in _ALIGNED.split(", ")])

    return run


def pair_counts(aligned: DataFrame, n_pairs: int) -> np.ndarray:
    """How often each possible pair of ids ends together in the whole corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_pairs, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=n_pairs)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["pair", "n"])

    # Bounded by the vocabularies, so it fits the driver for a corpus of any size.
    found = aligned.select("pairs").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(n_pairs, np.int64)
    counts[found["pair"]] = found["n"]
    return counts


def aligned_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per document its tokens on both sides, groups, and links of tokens that end together.

    ``(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)``. A link's
    count says how often its pair of ids is linked in the corpus; ``n_best`` links have the
    highest count of their second id. ``folder`` holds the tokenizers, by default the one
    that ``TOKENIZER_DIR`` names.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]
    aligned = materialize(docs.select("doc_id", "text").mapInArrow(_aligned(folder), _ALIGNED), "aligned")
    tokens = tokenizers(folder)
    second = tokens.pairs % len(tokens.second_bytes)
    counts = pair_counts(aligned, len(tokens.pairs))
    highest = np.zeros(len(tokens.second_bytes), np.int64)
    np.maximum.at(highest, second, counts)
    best = counts == highest[second]

    def rated(pairs: pa.Array) -> pa.Array:
        links = [np.frombuffer(x.as_buffer(), np.int32) for x in pairs]
        columns = [len(x) for x in links], [int(best[x].sum()) for x in links], [int(counts[x].sum()) for x in links]
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["n_links", "n_best", "count_sum"])

    rate = F.arrow_udf(rated, "n_links long, n_best long, count_sum long")
    return aligned.withColumn("rated", rate("pairs")).select("doc_id", "n_a", "n_b", "n_groups", "rated.*", "groups_sha256")
