"""Fingerprints of documents as Merkle trees over phrases, paragraphs and sections.

Sections end at blank lines and paragraphs at line breaks. Phrases, the leaves,
end at words chosen by their hash, so that an edit changes only the phrases
around it, in any language. A paragraph is hashed over its phrases, a section
over its paragraphs, the root over the sections. Two texts are equal exactly if
their roots are; where roots differ, the branches that differ lead to the edited
paragraphs. The leaves in common, counted with repeats and by length, say how alike
two texts are.

All of it is built from DataFrame functions. A NULL text counts as empty. An
empty text is a tree of one paragraph without phrases.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.workspace import materialize

_NO_ID = -(1 << 63)
#: One word in so many ends a phrase, or one character where text is read by character, so that phrases
#: are of similar length in all languages. A phrase without such an end is cut after ``MAX_PHRASE`` characters.
PHRASE_WORDS = 3
PHRASE_CHARS = 12
MAX_PHRASE = 32
LENGTH_BITS = 6
LENGTH_MASK = (1 << LENGTH_BITS) - 1
# Words with the white space after them. Scripts without spaces, and runs too long for a word, are read by character.
_IN_WORD = r"[^\s\x00\p{IsHan}\p{IsHiragana}\p{IsKatakana}]"
_WORD = rf"{_IN_WORD}{{1,32}}+(?!{_IN_WORD})\s*|(?s:.)"
_CUT = "\0"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _node(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def phrases(paragraph: Column) -> Column:
    """A paragraph cut after words chosen by their hash; what ends at such a word keeps a mark at its end."""
    words = F.regexp_extract_all(paragraph, F.lit(_WORD), F.lit(0))
    one_in = lambda w: F.when(F.length(w) == 1, PHRASE_CHARS).otherwise(PHRASE_WORDS)
    marked = F.transform(words, lambda w: F.when(F.xxhash64(w) % one_in(w) == 0, F.concat(w, F.lit(_CUT))).otherwise(w))
    cut = F.filter(F.split(F.array_join(marked, ""), r"(?<=\x00)"), lambda p: p != "")
    return F.flatten(F.transform(cut, lambda p: F.when(
        F.length(p) > MAX_PHRASE, F.regexp_extract_all(p, F.lit(f"(?s).{{1,{MAX_PHRASE}}}"), F.lit(0))).otherwise(F.array(p))))


def leaf_hashes(text: Column) -> Column:
    """The leaves: an array of sections, each an array of paragraphs, each an array of phrases.

    Each phrase is its length in two digits and its hash. Separators belong to what they end.
    """
    sections = F.split(F.coalesce(text, F.lit("")), r"(?<=\n\n)")
    return F.transform(sections, lambda s: F.transform(F.split(s, r"(?<=\n)"), lambda p: F.transform(phrases(p), lambda x: F.concat(F.lpad(F.length(x).cast("string"), 2, "0"), F.sha2(x, 256)))))


def paragraph_nodes(leaves: Column) -> Column:
    """An array of sections, each an array of paragraph hashes, over a ``leaf_hashes`` column."""
    return F.transform(leaves, lambda s: F.transform(s, _node))


def paragraph_hashes(text: Column) -> Column:
    """``paragraph_nodes`` of a text."""
    return paragraph_nodes(leaf_hashes(text))


def root_hash(paragraphs: Column) -> Column:
    """The root over a ``paragraph_hashes`` column."""
    return _node(F.transform(paragraphs, _node))


def edited_paragraphs(old: Column, new: Column) -> Column:
    """``(section, paragraph)`` positions, from 0, in ``new`` whose branch does not occur in ``old``.

    Both are ``paragraph_hashes`` columns. Sections found unchanged anywhere in
    ``old`` are skipped whole.
    """
    old_sections, old_paragraphs = F.transform(old, _node), F.flatten(old)
    differing = F.transform(new, lambda section, i: F.when(
        ~F.array_contains(old_sections, _node(section)),
        F.filter(F.transform(section, lambda p, k: F.when(~F.array_contains(old_paragraphs, p), F.struct(i.alias("section"), k.alias("paragraph")))),
                 lambda x: x.isNotNull())))
    return F.flatten(F.filter(differing, lambda x: x.isNotNull()))


def leaf_marks(leaves: Column) -> Column:
    """A short hash of each leaf of a ``leaf_hashes`` column and of its number among equal ones, so that sets keep repeats.

    The lowest ``LENGTH_BITS`` bits hold the length of the leaf.
    """
    length = lambda mark: mark.bitwiseAND(F.lit(LENGTH_MASK))
    with_length = lambda mark, n: F.shiftleft(mark, LENGTH_BITS).bitwiseOR(n)

    def numbered(marks: Column) -> Column:
        firsts = F.filter(F.transform(marks, lambda x, i: F.when(~x.eqNullSafe(F.get(marks, i - 1)), i)), lambda i: i.isNotNull())
        return _let(firsts, lambda at: F.flatten(F.transform(at, lambda first, i: F.transform(
            F.sequence(first, F.coalesce(F.get(at, i + 1), F.size(marks)) - 1), lambda k: with_length(F.hash(F.get(marks, first), k - first), length(F.get(marks, first)).cast("int"))))))

    return _let(F.sort_array(F.transform(F.flatten(F.flatten(leaves)), lambda x: with_length(F.xxhash64(x), F.left(x, F.lit(2)).cast("long")))), numbered)


def likeness(root: Column, marks: Column, other_root: Column, other_marks: Column) -> Column:
    """Share of the characters that are in common leaves, from 0 to 1; 1 for equal roots."""
    chars = lambda some: F.aggregate(some, F.lit(0), lambda total, m: total + m.bitwiseAND(F.lit(LENGTH_MASK)))
    both = chars(marks) + chars(other_marks)
    return F.when(root == other_root, 1.0).when(both == 0, 0.0).otherwise(2.0 * chars(F.array_intersect(marks, other_marks)) / both)


def successors(docs: DataFrame) -> DataFrame:
    """For each distinct ``id`` of ``docs(id, n_chars)`` its neighbours in a ring by descending id.

    ``(id, before, before_chars)``: the id that comes right before it and that
    document's length. Ids are cut into ranges; only the ends of the ranges,
    one row each, meet in one place.
    """
    ids = docs.groupBy("id").agg(F.max("n_chars").alias("n_chars")).repartitionByRange(F.desc("id"))
    ranges = materialize(ids.withColumn("range", F.spark_partition_id()), "id-ranges")
    last = F.min(F.struct("id", "n_chars"))
    in_order = Window.orderBy(F.desc("last.id"))
    ends = ranges.groupBy("range").agg(last.alias("last")).select(
        "range", F.coalesce(F.lag("last").over(in_order), F.min("last").over(Window.partitionBy())).alias("end_before"))
    within = F.lag(F.struct("id", "n_chars")).over(Window.partitionBy("range").orderBy(F.desc("id")))
    placed = ranges.withColumn("inside", within).join(ends, "range").withColumn("b", F.coalesce("inside", "end_before"))
    return placed.select("id", F.col("b.id").alias("before"), F.col("b.n_chars").alias("before_chars"))


def edit_comparison(docs: DataFrame) -> DataFrame:
    """Compare each document with the next one and with itself after its second half is overwritten from there.

    The next document is the one with the next smaller id; after the smallest
    comes the largest. ``(doc_id, n_chars, edited_text, root, edited_root,
    near_edited, near_next)``. Rows without an id come last and count as one id;
    of rows that share an id, one serves as next document.
    """
    # Both uses of the texts below need the same two columns, so that they share one shuffle.
    texts = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    ring = materialize(successors(texts.select("id", F.char_length("text").cast("long").alias("n_chars"))), "successors")
    placed = texts.join(ring, "id")
    # Only as much of the next text as the edit needs travels to its neighbour.
    heads = placed.withColumn("leaves", leaf_hashes(F.col("text"))).select(
        F.col("before").alias("id"), F.left("text", F.floor(F.col("before_chars") / 2).cast("int")).alias("head"),
        root_hash(paragraph_nodes(F.col("leaves"))).alias("next_root"), leaf_marks(F.col("leaves")).alias("next_marks"),
    ).dropDuplicates(["id"])
    n = F.char_length("text")
    edited = (
        placed.select("id", "text").join(heads, "id")
        .withColumn("half", F.floor(n / 2).cast("int"))
        .withColumn("edited_text", F.concat(F.left("text", n - F.col("half")), F.left("head", F.col("half"))))
        .withColumn("leaves", leaf_hashes(F.col("text"))).withColumn("edited_leaves", leaf_hashes(F.col("edited_text")))
        .select(F.nullif("id", F.lit(_NO_ID)).alias("doc_id"), n.cast("long").alias("n_chars"), "edited_text", "next_root", "next_marks",
                root_hash(paragraph_nodes(F.col("leaves"))).alias("root"), leaf_marks(F.col("leaves")).alias("marks"),
                root_hash(paragraph_nodes(F.col("edited_leaves"))).alias("edited_root"),
                leaf_marks(F.col("edited_leaves")).alias("edited_marks"))
    )
    like = lambda other: likeness(F.col("root"), F.col("marks"), F.col(f"{other}_root"), F.col(f"{other}_marks"))
    return edited.select("doc_id", "n_chars", "edited_text", "root", "edited_root", like("edited").alias("near_edited"), like("next").alias("near_next"))
