"""Mix sources to target weights by drawing fixed-length blocks.

The words of each source are packed end to end into blocks of fixed length. The
mix is a row of output shards with a fixed number of slots. Each shard draws how
many of its slots each source gets: the whole part of the expected number, and a
multinomial draw for what is left over. The slots of a source then run through
its blocks in a pseudorandom order, again and again, so that blocks are used
equally often, and slots meet blocks in a join on (source, block).

Everything is a DataFrame plan. A source with a large share of the rows is packed
in parts, so no window ever holds a whole source. Per source, only totals meet in
one place.

Defined cases: NULL and empty texts have size 0 and are never drawn. NULL is a
source of its own, after all others. Rows that repeat an id are packed as
separate documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Size of the mix as a share of the input, and how often a source may be used up.
SHARE = 1.5
MAX_REPEATS = 2
BLOCK_WORDS = 128
SHARD_BLOCKS = 65_536
#: Documents packed together; a source with more is packed in parts.
PART_ROWS = 2_000
SHUFFLE_ROUNDS = 12
#: Slots of a source that one row stands for until they are spread over tasks, and slots for a task.
RUN_SLOTS = 4_096
TASK_SLOTS = 65_536


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: ``number``, ``source_size``, ``source_rows`` and ``target``.

    The mix is shared by weight, except that no source gives more than
    ``max_repeats`` times its size; what it cannot give is shared among the rest.
    With the sources ordered by the level at which they run out, the common level
    is the largest one that its own source and all after it can reach.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("number") - 1) % len(weights) + 1).cast("int"))
    total = F.sum("source_size").over(Window.partitionBy()) * share
    by_limit = Window.orderBy("runs_out", "number")
    used_up = F.coalesce(F.sum("most").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    return (
        per_source.withColumn("number", number).withColumn("weight", weight)
        .withColumn("total", total).withColumn("most", F.col("source_size") * max_repeats)
        .withColumn("runs_out", F.col("most") / F.col("weight"))
        .withColumn("level", (F.col("total") - used_up) / weight_left)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("runs_out"), F.col("level"))).over(Window.partitionBy()))
        .withColumn("target", F.coalesce(F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")), F.col("most").cast("double")))
        .select("source", "number", "source_size", "source_rows", "target")
    )


def _uniform(*keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 52)) / float(1 << 52)


def shard_counts(sources: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """``(number, shard, slots, first_slot)``: how many slots of each shard each source gets."""
    everyone = Window.partitionBy()
    slots = F.round(F.sum("target").over(everyone) / block_words).cast("long")
    rows = (
        sources.withColumn("p", F.col("target") / F.sum("target").over(everyone)).withColumn("all_slots", slots)
        .where("target > 0 AND all_slots > 0")
        .select("number", "p", "all_slots", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("all_slots") - 1) / shard_blocks))).alias("shard"))
        .withColumn("expected", F.least(F.lit(shard_blocks), F.col("all_slots") - F.col("shard") * shard_blocks) * F.col("p"))
        .withColumn("whole", F.floor("expected"))
    )
    up_to = Window.partitionBy("shard").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    drawn = (
        rows.withColumn("high", F.sum(F.col("expected") - F.col("whole")).over(up_to))
        .withColumn("low", F.coalesce(F.lag("high").over(Window.partitionBy("shard").orderBy("number")), F.lit(0.0)))
        .withColumn("top", F.max("high").over(Window.partitionBy("shard")))
    )
    # All sources of a shard see the same uniform draws and count those that fall into their own interval.
    draws = F.transform(F.sequence(F.lit(1), F.round("top").cast("int")), lambda i: _uniform(F.lit(seed), F.col("shard"), i) * F.col("top"))
    extra = F.when(F.round("top") >= 1, F.size(F.filter(draws, lambda u: (u >= F.col("low")) & (u < F.col("high"))))).otherwise(0)
    before = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return drawn.withColumn("slots", F.col("whole") + extra).select(
        "number", "shard", "slots", F.coalesce(F.sum("slots").over(before), F.lit(0)).alias("first_slot"))


def shuffled_index(index: Column, n: Column, key: Column, rounds: int = SHUFFLE_ROUNDS) -> Column:
    """A pseudorandom permutation of 0 to ``n`` - 1 for any ``n``, without a table.

    Each round pairs an index with its mirror image around a random point and
    swaps the two or not, by a hash of the pair.
    """

    def swap_or_not(x: Column, i: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(key, i), n) - x, n)
        return F.when(F.xxhash64(key, i, F.greatest(x, mirror)) % 2 == 0, mirror).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, swap_or_not)


def packed_sources(docs: DataFrame, sources: DataFrame, block_words: int, part_rows: int) -> tuple[DataFrame, DataFrame]:
    """The span of each document in the blocks of its source, and the number of blocks of each source."""
    placed = (
        docs.join(sources, docs["source"].eqNullSafe(sources["source"]))
        .select("row", "doc_id", "text_hash", "size", "source_size", "target", "number",
                F.pmod(F.xxhash64("doc_id", "text_hash"), F.ceil(F.col("source_rows") / part_rows)).alias("part"))
    )
    order = Window.partitionBy("number", "part").orderBy(F.xxhash64("doc_id"), "doc_id", "text_hash", "row")
    spans = placed.withColumn("start", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    blocks = placed.groupBy("number", "part").agg(F.ceil(F.sum("size") / block_words).alias("blocks"))
    before = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("first_block", F.coalesce(F.sum("blocks").over(before), F.lit(0))).drop("blocks")
    return spans.join(offsets, ["number", "part"]), blocks.groupBy("number").agg(F.sum("blocks").alias("n_blocks"))


def drawn_pieces(
    docs: DataFrame, weights=WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, part_rows: int = PART_ROWS, seed: int = 1,
) -> DataFrame:
    """Each document cut at block borders, with how often the mix uses each piece.

    ``(row, doc_id, text_hash, size, source_size, target, piece_start, piece_words, uses)``;
    a document without words has one piece of no words. ``row`` tells rows apart.
    """
    sizes = materialize(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash")), "sizes")
    sources = materialize(source_targets(sizes, weights, share, max_repeats), "source-targets")
    spans, blocks = packed_sources(sizes, sources, block_words, part_rows)
    # Few rows hold very many slots, so Spark is told how many tasks they need.
    tasks = 1 + int((sources.agg(F.sum("target")).first()[0] or 0) / block_words / TASK_SLOTS)
    slots = (
        shard_counts(sources, block_words, shard_blocks, seed).where("slots > 0").join(blocks, "number")
        .select("number", "n_blocks", "first_slot", (F.col("first_slot") + F.col("slots") - 1).alias("last_slot"))
        # A few rows become very many: dealt out in runs first, so that all tasks take part.
        .select("*", F.explode(F.sequence("first_slot", "last_slot", F.lit(RUN_SLOTS).cast("long"))).alias("run"))
        .repartition(tasks, "number", "run")
        .select("number", "n_blocks", F.explode(F.sequence("run", F.least("last_slot", F.col("run") + RUN_SLOTS - 1))).alias("slot"))
        # A draw can exceed what a source may give by a few slots; these stay empty.
        .where(F.col("slot") < F.col("n_blocks") * max_repeats)
    )
    # Each time through the blocks has its own order.
    key = F.xxhash64(F.lit(seed), "number", F.floor(F.col("slot") / F.col("n_blocks")))
    uses = slots.select("number", shuffled_index(F.pmod("slot", "n_blocks"), F.col("n_blocks"), key).alias("block")).groupBy("number", "block").agg(F.count("*").alias("uses"))
    first, last = F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.greatest("size", F.lit(1)) - 1) / block_words)
    low, high = F.greatest("start", F.col("in_part") * block_words), F.least(F.col("start") + F.col("size"), (F.col("in_part") + 1) * block_words)
    pieces = spans.withColumn("in_part", F.explode(F.sequence(first, last))).select(
        "row", "doc_id", "text_hash", "size", "source_size", "target", "number", (F.col("first_block") + F.col("in_part")).alias("block"),
        (low - F.col("start")).alias("piece_start"), (high - low).alias("piece_words"))
    # Few rows stand for all slots, so Spark would take the blocks for a small table and send them all to every executor.
    return pieces.join(uses.hint("merge"), ["number", "block"], "left").select(
        "row", "doc_id", "text_hash", "size", "source_size", "target", "piece_start", "piece_words", F.coalesce("uses", F.lit(0)).alias("uses"))


def taken_words(docs: DataFrame, **settings) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every row of ``docs``; repeats count in ``taken``."""
    return (
        drawn_pieces(docs, **settings).groupBy("row", "doc_id", "size", "source_size", "target")
        .agg(F.sum(F.col("piece_words") * F.col("uses")).cast("long").alias("taken")).drop("row")
    )


def unbroken_runs(pieces: Column, max_repeats: int) -> Column:
    """``(start, words)`` of the neighbouring pieces that are used at least once, then of those used twice, and so on.

    ``pieces`` is an array of ``(piece_start, piece_words, uses)``, ascending.
    """
    def runs(times: int) -> Column:
        used = F.filter(pieces, lambda p: p["uses"] >= times)
        end = lambda p: p["piece_start"] + p["piece_words"]
        firsts = F.filter(F.transform(used, lambda p, i: F.when((i == 0) | (end(F.get(used, i - 1)) != p["piece_start"]), p["piece_start"])), lambda x: x.isNotNull())
        ends = F.filter(F.transform(used, lambda p, i: F.when((i == F.size(used) - 1) | (F.get(used, i + 1)["piece_start"] != end(p)), end(p))), lambda x: x.isNotNull())
        return F.zip_with(firsts, ends, lambda first, last: F.struct(first.alias("start"), (last - first).alias("words")))

    return F.flatten(F.array(*map(runs, range(1, max_repeats + 1))))


def mixed_documents(docs: DataFrame, max_repeats: int = MAX_REPEATS, **settings) -> DataFrame:
    """What the mix takes of ``docs``, with all their columns: one row for each unbroken run of a text.

    So no text holds words that were no neighbours, and what is taken again is a row of
    its own; ids repeat accordingly. Documents of which nothing is taken are left out.
    Rows that share both id and text follow the draw of one of them.
    """
    piece = F.struct("piece_start", "piece_words", "uses")
    drawn = (
        drawn_pieces(docs, max_repeats=max_repeats, **settings).where("uses > 0 AND piece_words > 0").groupBy("row", "doc_id", "text_hash")
        .agg(F.array_sort(F.collect_list(piece)).alias("pieces"))
        .groupBy("doc_id", "text_hash").agg(F.min_by("pieces", "row").alias("pieces"))
    )
    # Inside a struct, columns of any name are safe from those added here.
    whole = docs.select(F.struct("*").alias("doc"))
    # Ids can repeat or be missing, so texts tell documents apart as well.
    joined = whole.join(drawn, F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("doc.text") == F.col("text_hash")))
    # Words with the white space before them, so that the layout inside a run stays.
    split = joined.select("doc", "pieces", F.regexp_extract_all("doc.text", F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)).alias("words"))
    cut = lambda run: F.ltrim(F.array_join(F.slice("words", (run["start"] + 1).cast("int"), run["words"].cast("int")), ""))
    texts = F.transform(unbroken_runs(F.col("pieces"), max_repeats), lambda run: F.when(run["words"] == F.size("words"), F.col("doc.text")).otherwise(cut(run)))
    taken = split.select("doc", F.explode(texts).alias("taken_text"))
    return taken.select(*[(F.col("taken_text") if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns])
