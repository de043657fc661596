"""Find licence notices in texts by word-pair overlap with known notices.

Lines, sentences, blocks between blank lines and the whole text are compared with
each template by the Dice coefficient over distinct pairs of neighbouring words,
after case, punctuation and layout are removed. So are windows as long as a
template, laid around its telling words, which find notices inside other text.
Where matches overlap, the best one counts. Two texts whose numbers of pairs differ
too much cannot reach the threshold, so most passages are compared with few
templates or none.

NULL and empty texts have no licence. Rows that repeat an id are reported once
per id and licence.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.llm.license_texts import TEMPLATES

MIN_DICE = 0.8
#: Words of a text within which matches are compared with each other.
STRETCH = 64
#: Words of any English text, which tell nothing about licences.
COMMON = {"a", "an", "and", "any", "be", "by", "can", "for", "in", "is", "it", "of", "on", "or", "the", "this", "to", "with"}


@dataclass(frozen=True)
class Template:
    """A notice as its words and their distinct pairs."""

    license: str
    words: tuple[str, ...]
    pairs: tuple[str, ...]

    def sizes(self, min_dice: float) -> tuple[int, int]:
        """Numbers of pairs with which a passage can reach the threshold: 2 min(a, b) / (a + b) bounds the coefficient."""
        ratio = min_dice / (2 - min_dice)
        return math.ceil(len(self.pairs) * ratio - 1e-9), math.floor(len(self.pairs) / ratio + 1e-9)


def templates(texts: dict[str, list[str]]) -> list[Template]:
    out = []
    for name, notices in texts.items():
        for notice in notices:
            words = re.findall(r"[^\W_]+", notice.lower())
            out.append(Template(name, tuple(words), tuple(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))))
    return out


def signal_words(known: list[Template], min_dice: float) -> list[str]:
    """Long words of which a text needs at least one to match any template.

    A match holds at least ``min_dice / (2 - min_dice)`` of a template's pairs.
    So it holds one of any set of pairs that is larger than the rest; for each
    template that set is filled with the pairs of its longest words.
    """
    chosen: set[str] = set()
    for t in known:
        pairs = [p.split(" ") for p in t.pairs]
        spare = len(pairs) - t.sizes(min_dice)[0]
        words = sorted({w for p in pairs for w in p}, key=lambda w: (w in COMMON, w not in chosen, -len(w), w))
        own: set[str] = set()
        while sum(1 for p in pairs if own & set(p)) <= spare:
            own.add(words.pop(0))
        chosen |= own
    return sorted(chosen)


def anchors(known: list[Template], signals: list[str]) -> list[tuple[str, int, int]]:
    """``(word, offset, length)``: where each telling word first stands in a template, and how many words that has."""
    return sorted({(w, t.words.index(w), len(t.words)) for t in known for w in signals if w in t.words})


def _signed_hash(pair: str) -> int:
    """What Spark's ``xxhash64`` gives for a string."""
    return int.from_bytes(xxhash.xxh64_digest(pair.encode(), 42), "big", signed=True)


def words_of(text: Column) -> Column:
    """Lower-case words of a text in order."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def words_with_breaks(text: Column) -> Column:
    """The words of ``words_of``, each after the line breaks and sentence ends (``\\x01``) that precede it."""
    ended = F.regexp_replace(F.lower(text), r"([.!?;:])(?=\s)", "$1\x01")
    plain = F.regexp_replace(ended, r"[^\p{L}\p{N}\n\x01]+", " ")
    joined = F.regexp_replace(F.regexp_replace(plain, r"(?<=[\n\x01]) ", ""), r" ?([\n\x01]+)", " $1")
    return F.split(F.regexp_replace(joined, r"^[ \n\x01]+|[ \n\x01]+$", ""), " ")


def passages(marked: Column) -> Column:
    """``(first, last)`` word positions, from 1, of the lines, sentences and blocks of a text, and of the whole."""

    def pieces(starts_one: Callable[[Column], Column]) -> Column:
        begun = F.array_compact(F.transform(marked, lambda w, i: F.when((i == 0) | starts_one(w), i + 1)))
        bound = F.transform(F.array(begun), lambda at: F.zip_with(
            at, F.concat(F.slice(at, 2, F.size(at)), F.array(F.size(marked) + 1)), lambda a, b: F.struct(a.alias("first"), (b - 1).alias("last"))))
        return bound[0]

    blank_line = lambda w: F.translate(w, "\x01", "").startswith("\n\n")
    whole = F.array(F.struct(F.lit(1).alias("first"), F.size(marked).alias("last")))
    return F.concat(pieces(lambda w: w.contains("\n")), pieces(lambda w: w.contains("\x01") | blank_line(w)), pieces(blank_line), whole)


def windows(words: Column, places: list[tuple[str, int, int]]) -> Column:
    """``(first, last)`` positions, from 1, of the windows that ``anchors`` lay over an array of words."""
    by_word: dict[str, list[Column]] = {}
    for word, offset, length in places:
        by_word.setdefault(word, []).append(F.struct(F.lit(offset).alias("offset"), F.lit(length).alias("length")))
    known = F.create_map(*[x for word, spans in by_word.items() for x in (F.lit(word), F.array(*spans))])
    telling = F.array(*map(F.lit, by_word))
    hits = F.filter(F.transform(words, lambda w, i: F.when(F.array_contains(telling, w), F.struct(w.alias("word"), i.alias("at")))), lambda h: h.isNotNull())
    laid = F.transform(hits, lambda h: F.transform(known[h["word"]], lambda a: F.struct(
        F.greatest(h["at"] - a["offset"] + 1, F.lit(1)).alias("first"), (h["at"] - a["offset"] + a["length"]).alias("last"))))
    return F.flatten(laid)


def without_beaten(matches: DataFrame) -> DataFrame:
    """The matches of each text without those that share most of their place with a better one.

    A match of another licence gives way only to a strictly better one that is at
    least half as long. Matches meet in stretches of ``STRETCH`` words, so the
    work grows with the length of a text, not with its square.
    """
    length = lambda m: m["last"] - m["first"] + 1

    def beaten(x: Column, y: Column) -> Column:
        shared = F.least(x["last"], y["last"]) - F.greatest(x["first"], y["first"]) + 1
        rank = lambda m: F.struct(m["dice"], length(m), -m["first"])
        gives_way = F.when(x["license"] == y["license"], rank(y) > rank(x)).otherwise((y["dice"] > x["dice"]) & (2 * length(y) >= length(x)))
        return (2 * shared > F.least(length(x), length(y))) & gives_way

    stretch = lambda c: F.floor(F.col(c) / STRETCH)
    # Only the first stretch of a match carries its text.
    met = (
        matches.withColumn("stretch", F.explode(F.sequence(stretch("first"), stretch("last"))))
        .withColumn("passage", F.when(F.col("stretch") == stretch("first"), F.col("passage")))
        .groupBy("row", "doc_id", "stretch").agg(F.collect_list(F.struct("dice", "license", "first", "last", "passage")).alias("here"))
    )
    judged = F.transform("here", lambda x: F.struct(
        *[x[c].alias(c) for c in ("dice", "license", "first", "last", "passage")], F.exists("here", lambda y: beaten(x, y)).alias("beaten")))
    return (
        met.select("row", "doc_id", F.inline(judged)).groupBy("row", "doc_id", "license", "first", "last", "dice")
        .agg(F.max("passage").alias("passage"), F.max("beaten").alias("beaten")).where("NOT beaten")
    )


def license_notices(docs: DataFrame, texts: dict[str, list[str]] = TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """``(doc_id, license, dice, n_passages, passage)`` for each licence that a document mentions.

    ``passage`` is the best match in normalised form, ``dice`` its coefficient,
    ``n_passages`` the number of different matches that do not overlap.
    """
    known = templates(texts)
    bounds = [t.sizes(min_dice) for t in known]
    least = min(b[0] for b in bounds)
    telling = signal_words(known, min_dice)
    # Most documents have none of the telling words and are dropped before they are cut up.
    likely = (
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", words_of(F.col("text")).alias("words"))
        .where(F.arrays_overlap("words", F.array(*map(F.lit, telling))))
    )
    # A single constant, rather than an expression for each template, keeps the plan small.
    constant = F.array(*[
        F.struct(F.lit(t.license).alias("license"), F.lit(low).alias("least"), F.lit(high).alias("most"),
                 F.array(*[F.lit(_signed_hash(p)).cast("long") for p in t.pairs]).alias("pairs"))
        for t, (low, high) in zip(known, bounds)])

    def scores(own: Column) -> Column:
        """Templates that the pairs of a passage match, after the comparison of sizes."""
        near = F.filter(constant, lambda t: F.size(own).between(t["least"], t["most"]))
        scored = F.transform(near, lambda t: F.struct(
            (2.0 * F.size(F.array_intersect(own, t["pairs"])) / (F.size(own) + F.size(t["pairs"]))).alias("dice"), t["license"].alias("license")))
        return F.filter(scored, lambda m: m["dice"] >= min_dice)

    def found(doc: Column) -> Column:
        """Matches of a text with their places; only these carry text of their own."""

        def at(place: Column) -> Column:
            own = F.array_distinct(F.slice(doc["pairs"], place["first"], place["last"] - place["first"]))
            text = F.array_join(F.slice(doc["words"], place["first"], place["last"] - place["first"] + 1), " ")
            return F.transform(F.flatten(F.transform(F.array(own), scores)), lambda m: F.struct(
                m["dice"].alias("dice"), m["license"].alias("license"), place["first"].alias("first"), place["last"].alias("last"), text.alias("passage")))

        return F.flatten(F.transform(F.filter(doc["places"], lambda p: p["last"] - p["first"] >= least), at))

    def pairs_and_places(doc: Column) -> Column:
        words = doc["words"]
        n = F.size(words)
        pairs = F.zip_with(F.slice(words, 1, n - 1), F.slice(words, 2, n), lambda a, b: F.xxhash64(F.concat(a, F.lit(" "), b)))
        # Spark finds equal numbers by hash, but compares each struct with all others. Last positions
        # beside lengths give numbers whose hashes differ; first beside last ones would not.
        last = lambda p: F.least(p["last"], n)
        number = lambda p: last(p) * F.lit(1 << 32) + last(p) - p["first"]
        numbers = F.concat(F.transform(passages(doc["marked"]), number), F.transform(windows(words, anchors(known, telling)), number))
        places = F.transform(F.array_distinct(numbers), lambda x: F.struct(
            (F.shiftright(x, 32) - x % (1 << 32)).cast("int").alias("first"), F.shiftright(x, 32).cast("int").alias("last")))
        return F.struct(words.alias("words"), pairs.alias("pairs"), places.alias("places"))

    # Each step is bound to a lambda variable, so that it is computed once for a text and not for each passage.
    cut = F.transform(F.array(F.struct("words", words_with_breaks(F.col("text")).alias("marked"))), pairs_and_places)
    matches = likely.select("row", "doc_id", F.inline(F.flatten(F.transform(cut, found))))
    return without_beaten(matches).groupBy("doc_id", "license").agg(
        F.max("dice").alias("dice"), F.countDistinct("passage").alias("n_passages"), F.max_by("passage", F.struct("dice", "passage")).alias("passage"))
