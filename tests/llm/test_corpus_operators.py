"""Mixing, packing, fingerprints, archives and tool calls on small rows."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib

import numpy as np
from pyspark.sql import functions as F

from matchlens.llm import chat_tools, merkle, mixing, packing, warc


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string")


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, " ".join(["w"] * (40 + i % 60)), [None, "a", "b", "c"][i % 4], "clash") for i in range(400)] + [(400, None, "a", "x"), (401, "", "empty", "x")]
    settings = dict(block_words=8, part_rows=20)
    got = mixing.taken_words(frame(spark, rows), **settings).collect()
    assert len(got) == 402 and all(0 <= r.taken <= 2 * r.size for r in got)
    sums = {}
    for r in got:
        t = sums.setdefault((r.source_size, r.target), [0, 0])
        t[0] += r.taken
    assert abs(sum(t for _, t in sums) - 1.5 * sum(r.size for r in got)) < 1
    assert all(abs(taken - target) <= 0.03 * target for (_, target), (taken, _) in sums.items())
    again = mixing.taken_words(frame(spark, rows), **settings)
    assert sorted((r.doc_id, r.taken) for r in got) == sorted((r.doc_id, r.taken) for r in again.collect())
    words = mixing.mixed_documents(frame(spark, rows), **settings).select(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == sum(r.taken for r in got)
    assert mixing.taken_words(frame(spark, rows).limit(0)).count() == 0


def test_mix_keeps_documents_apart_that_share_an_id(spark):
    """Made-up texts of different lengths, without an id or with the same one."""
    sizes = {"a": 50, "b": 3000, "c": 1000, "d": 20, "e": 2000}
    rows = [(7 if w in "de" else None, " ".join(f"{w}{i}" for i in range(n)), "s", w) for w, n in sizes.items()]
    # A single source that is used up once gives every word.
    got = mixing.mixed_documents(frame(spark, rows), share=1.0, max_repeats=1, block_words=10, part_rows=1000)
    assert {r["size"]: len(r.text.split()) for r in got.collect()} == sizes


def test_shuffled_index_is_a_permutation(spark):
    for n in (1, 2, 7, 100):
        got = spark.range(n).select(mixing.shuffled_index(F.col("id"), F.lit(n), F.lit(5)).alias("i")).collect()
        assert sorted(r.i for r in got) == list(range(n))


def test_packed_pieces_rebuild_each_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, world. " * n for n in (1, 50, 3000)] + ["École <|endoftext|> it's 12ab ΟΔΟΣ", None, "", "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    pieces = sorted(packing.packed_pieces(docs, path).collect(), key=lambda r: (r.doc_id, r.start))
    tokenizer = packing.WordEncoder(path).tokenizer
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        at = 0
        for p in (p for p in pieces if p.doc_id == i):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    windows = {}
    for p in pieces:
        windows.setdefault((p.sequence_id, p.window_tokens), []).append((p.offset, p.length))
    for (_, size), inside in windows.items():
        at = 0
        for offset, length in sorted(inside):
            assert offset == at
            at += length
        assert at <= size
    assert sum(sum(x[1] for x in v) != size for (_, size), v in windows.items()) <= 1


def test_edits_and_neighbours(spark):
    texts = {1: "One. Two.\nThree.\n\nFour. Five.", 5: "One. Two.\nThree.\n\nFour. Five.", 9: None, 12: "Élan vital. " * 20}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in merkle.edit_comparison(docs).collect()}
    order = sorted(texts, reverse=True)
    for i, d in enumerate(order):
        own, after = texts[d] or "", texts[order[(i + 1) % 4]] or ""
        assert got[d].edited_text == own[: len(own) - len(own) // 2] + after[: len(own) // 2]
    assert got[5].root == got[1].root != got[12].root and got[5].near_next == 1.0
    pair = spark.createDataFrame([("a\nb\n\nc\nd", "a\nb\n\nc\nX")], "old string, new string")
    leaves = pair.select(merkle.paragraph_hashes(F.col("old")).alias("o"), merkle.paragraph_hashes(F.col("new")).alias("n"))
    edited = leaves.select(merkle.edited_paragraphs(F.col("o"), F.col("n")).alias("e")).first().e
    assert [tuple(x) for x in edited] == [(1, 1)]


def test_likeness_counts_unchanged_phrases_in_any_text(spark):
    words = [f"w{i * i % 997}" for i in range(600)]
    chinese = "".join(chr(0x4E00 + i * i % 3989) for i in range(400))
    texts = {6: " ".join(words), 5: chinese, 4: "again " * 400, 3: "".join(words), 2: "x. " * 300, 1: "Other words, " * 400}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in merkle.edit_comparison(docs).collect()}
    assert all(0.35 < got[i].near_edited < 0.8 for i in texts), {i: got[i].near_edited for i in texts}
    pair = spark.createDataFrame([("a b c d " * 50, "a b c d " * 100)], "old string, new string")
    marks = [merkle.leaf_marks(merkle.leaf_hashes(F.col(c))) for c in ("old", "new")]
    assert abs(pair.select(merkle.likeness(F.lit("x"), marks[0], F.lit("y"), marks[1])).first()[0] - 2 / 3) < 0.02


def test_archives_round_trip(spark):
    html = {1: "<p>é</p>", 2: "<p>é</p>", 3: None, 4: "", 5: "x\r\n\r\ny" * 5000, None: "<p>é</p>"}
    pages = spark.createDataFrame([(k, f"http://example.org/{k}\r\nX: y", v) for k, v in html.items()], "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.archive_round_trip(pages).collect()}
    for k, v in html.items():
        payload = (v or "").encode()
        assert got[k].payload_bytes == len(payload)
        assert got[k].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {k: r.refers_to for k, r in got.items()} == {1: 2, 2: None, 3: 4, 4: None, 5: None, None: 2}


def test_index_reaches_single_records():
    record = lambda name, block: f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <{name}>\r\nContent-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()
    whole = zlib.compress(record("a", "first") + record("b", "second"), wbits=31)
    archive, index = warc.normalised(whole)
    import json

    entries = [json.loads(x) for x in zlib.decompress(index, wbits=31).splitlines()]
    assert [warc.read_record(archive, e["offset"], e["length"])[1] for e in entries] == [b"first", b"second"]


def test_tool_calls_are_linked_and_ordered(spark):
    # The chat and its tool calls are made up for the test.
    call = lambda i, args, uses=None: (i, "add", args, uses)
    rows = [
        (1, 1, "assistant", "hm", [call("b", '{"y":2, "x":1}', "a")], None),
        (1, 2, "assistant", None, [call("a", '{"x":"one"}'), call("c", "{}", "c")], None),
        (1, 3, "tool", "3", None, "b"), (1, 0, "tool", "1", None, "a"), (1, 4, "tool", "?", None, "zz"), (1, 5, None, None, None, None),
    ]
    schema = "conv_id long, turn long, role string, text string, tool_calls array<struct<call_id:string,name:string,arguments:string,uses:string>>, tool_call_id string"
    messages = spark.createDataFrame(rows, schema)
    events = chat_tools.linked_events(messages, {"add": {"x": ("integer", True), "y": ("integer", False)}})
    got = events.orderBy("conv_id", "at_turn", "depth", "step", "turn", "position").collect()
    linked = [(r.kind, r.call_id) for r in got if r.call_id in ("a", "b")]
    assert linked == [("call", "a"), ("result", "a"), ("call", "b"), ("result", "b")]
    by_call = {r.call_id: r for r in got if r.kind == "call"}
    assert by_call["b"].problem is None and by_call["a"].problem == "x is not of type integer" and by_call["c"].status == "circular"
    assert '{\\"x\\":1,\\"y\\":2}' in by_call["b"].line
    assert next(r for r in got if r.call_id == "zz").status == "no call"
    assert len(got) == 3 + 3 + 3
