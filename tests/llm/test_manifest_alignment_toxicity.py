"""The manifest, token alignment and toxicity against plain computations on small made-up texts."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlens.llm import manifest, token_alignment, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, leaf string, position int"


def frame(spark, rows):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(r):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[3], r[2], r[4], r[1])))


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


def test_manifest_proves_rows_and_finds_changed_copies(spark):
    # A large source, small ones, a missing source, repeated rows, missing ids and a long text.
    rows = [(i, f"text {i}\n", "en", "big", i) for i in range(2300)] + [(7, None, None, None, None), (None, "é" * 300_000, "de", None, 1)]
    rows += [(5, "twice", "en", "é", 5)] * 2 + [(1, "", "fr", "a", 0)]
    got = manifest.check_copies(frame(spark, rows), F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))).collect()
    by_source = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        by_source.setdefault(r[3], []).append(plain_leaf(r))
    roots = {s: plain_root(leaves) for s, leaves in by_source.items()}
    root = plain_root([roots[s] for s in (None, "a", "big", "é")])
    assert Counter(r.leaf for r in got) == Counter(map(plain_leaf, rows)) and {r.root for r in got} == {root}
    assert {r.subroot for r in got} == set(roots.values())
    changed = {plain_leaf(r) for r in rows if r[0] is not None and r[0] % 2 == 0 and "\n" in (r[1] or "")}
    assert all(r.verified == (r.leaf not in changed) == (r.folded_root == root) for r in got)


def test_manifest_of_few_rows(spark):
    empty = frame(spark, [(1, "a", "en", "s", 1)]).limit(0)
    assert manifest.check_copies(empty, F.col("text")).count() == 0
    row = (1, "a", "en", "s", 1)
    got = manifest.check_copies(frame(spark, [row]), F.col("text")).first()
    assert got.leaf == got.subroot == got.root == plain_leaf(row) and got.proof_sha256 == sha("") and got.verified


def test_only_nodes_that_cannot_be_computed_are_fetched():
    for known in ([0], [4, 5], [0, 1, 2], [3, 10, 26], list(range(27))):
        wanted = dict(manifest.missing_nodes(np.array(known), 27))
        have = {(0, k) for k in known} | {(level, int(k)) for level, nodes in wanted.items() for k in nodes}
        for level in range(3):
            up = {k // 3 for lv, k in have if lv == level}
            assert all((level, c) in have for p in up for c in range(3 * p, 3 * p + 3))
            # Nothing fetched could have been derived from the level below.
            assert not {(level + 1, p) for p in up} & {(lv, int(k)) for lv in wanted for k in wanted[lv]}
            have |= {(level + 1, p) for p in up}
    assert not any(len(nodes) for _, nodes in manifest.missing_nodes(np.arange(10), 10))


ODD_TEXTS = [None, "", " ", "  ", "\n", "x\r", "a \n b\r c ", "<s> </s> <|endoftext|> x", "é ﬁ ½ 　x", "中文没有空格", "a\x1c b", "▁ x▁ y", "x  ", " \t x", "it's 12,5% (off)"]


def plain_alignment(tokens, text):
    """Groups and links by walking along both token lists."""
    if not text:
        return "", []
    a, b = tokens.first.encode_ordinary(f" {text}"), tokens.second.encode(text)
    if any(b"".join(names[i] for i in ids) != f" {text}".encode() for names, ids in ((tokens.first_bytes, a), (tokens.second_bytes, b))):
        return "", []
    groups, links, open_a, open_b, at_a, at_b = [], [], [], [], 0, 0
    a, b = a[::-1], b[::-1]
    while a or b:
        if at_a <= at_b:
            open_a.append(a.pop())
            at_a += len(tokens.first_bytes[open_a[-1]])
        else:
            open_b.append(b.pop())
            at_b += len(tokens.second_bytes[open_b[-1]])
        if at_a == at_b:
            groups.append(",".join(map(str, open_a)) + "|" + ",".join(map(str, open_b)))
            links.append((open_a[-1], open_b[-1]))
            open_a, open_b = [], []
    return ";".join(groups), links


def test_alignment_equals_a_plain_walk(spark):
    texts = [*ODD_TEXTS, "the cat and the hat, the cats", "the cat and the hat, the cats", "lorem ipsum " * 20_000]
    tokens = token_alignment.tokenizers(os.environ["TOKENIZER_DIR"])
    plain = [plain_alignment(tokens, t) for t in texts]
    counts = Counter(link for _, links in plain for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    docs = frame(spark, [(i, t, "en", "s", 0) for i, t in enumerate(texts)])
    for r in token_alignment.aligned_documents(docs).collect():
        groups, links = plain[r.doc_id]
        expected = (len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), sha(groups) if groups else "")
        assert (r.n_links, r.n_best, r.count_sum, r.groups_sha256) == expected and r.n_groups == (groups.count(";") + 1 if groups else 0)
    assert token_alignment.aligned_documents(docs.limit(0)).count() == 0


def test_sparse_products_equal_dense_ones():
    rng = np.random.default_rng(0)
    cuts = [np.diff(np.r_[0, np.sort(rng.choice(np.arange(1, 60), n, replace=False)), 60]) for n in (11, 17)]
    aligned = token_alignment.align(*cuts)
    a, b = (np.repeat(np.eye(len(c), dtype=int), c, axis=1) for c in cuts)
    dense = a @ b.T
    assert {tuple(x) for x in aligned.links.tolist()} == {(i, j, dense[i, j]) for i, j in zip(*np.nonzero(dense))}
    groups = np.r_[0, np.cumsum(cuts[0])[aligned.ending[:, 0]]]
    of = [np.searchsorted(groups[1:], np.cumsum(c)) for c in cuts]
    shared = aligned.shared_group()
    assert [shared.columns[i:j].tolist() for i, j in zip(shared.starts, shared.starts[1:])] == [np.flatnonzero(of[1] == g).tolist() for g in of[0]]


def test_toxic_documents_stand_out_among_held_out_ones(spark):
    # Invented syllables; "zwackel" and "grumpf" play the part of insults.
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(["ba", "lo", "mi", "ter", "en", "su", "ka"], 3))
    rows = []
    for i in range(600):
        text = [word() for _ in range(30)]
        if i % 6 == 0:
            text[7:8] = ["Zwackel", "grumpf"]
        rows.append((i, " ".join(text), "en", "s", 0))
    rows += [(900, None, "en", "s", 0), (901, "", "en", "s", 0), (902, "ba lo " * 50_000 + "zwackel du grumpf", "en", "s", 0)]
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(400)] + [(5000, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = {r.doc_id: r for r in toxicity.scored_documents(docs, model).collect()}
    assert all(scores[i].predicted == (i % 6 == 0) for i in range(400, 600))
    assert scores[902].predicted == 1 and scores[900].score == scores[901].score < 0.5
    nothing = toxicity.fit(docs, labels.where("toxic = 0"))
    assert toxicity.scored_documents(docs, nothing).agg(F.max("score")).first()[0] == pytest.approx(0)
    assert toxicity.scored_documents(docs.limit(0), model).count() == 0
