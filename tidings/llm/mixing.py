"""Mixing sources to target weights, in blocks of words.

The documents of a source, laid end to end, are cut into blocks of equal length. The mix has slots;
each source gets as many as its target needs, and each slot falls on one of the output shards at
random, which makes the counts of each source per shard multinomial (:func:`mix_blocks`). Slots are mapped to blocks by a
pseudorandom permutation of the source's block numbers for each pass over the source, so no block is
taken twice before all have been taken once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings.llm.common import SPACES, identified, small, text_or_empty, word_count, written

BLOCK_WORDS = 64
SHARDS = 1024
WEIGHTS = [3, 1, 2]
SHARE = 1.5  # words in the mix, as a multiple of the words there are
MOST_PASSES = 2  # no source gives more than this multiple of its words
# Rows of one source are summed in runs of this many, so that a large source is many small tasks' work.
RUN_ROWS = 8192
# Primes far above any number of blocks; multiplying by one modulo that number permutes the blocks.
PRIMES = [2305843009213693951, 1000000000000000003, 1000000000000000009]


def source_targets(rows: DataFrame) -> DataFrame:
    """Words, target and number of slots of each source: (source_key, source, source_size, target, blocks, slots).

    Sources in code point order, null last, weigh 3, 1, 2 in turn. A target above MOST_PASSES times
    its source stops there and the rest is shared by weight among the others: in order of words per
    weight, sources are capped until the share of the next one fits. One short row per source is
    sorted in a single task.
    """
    sizes = rows.groupBy("source_key", "source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (place - 1) % len(WEIGHTS) + 1))
    cap = MOST_PASSES * F.col("source_size")
    order = Window.orderBy(cap / F.col("weight"), "source_key")
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = SHARE * F.sum("source_size").over(everything) - F.coalesce(
        F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shares = weighed.withColumns({
        "place": F.row_number().over(order),
        "share": left / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))})
    fits = F.when(F.col("share") <= cap / F.col("weight"), F.struct("place", "share"))
    target = F.least(F.min(fits).over(everything)["share"] * F.col("weight"), cap.cast("double"))
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    return (shares.withColumn("target", target).withColumn("blocks", blocks)
            .withColumn("slots", F.when(F.col("blocks") == 0, F.lit(0)).otherwise(
                F.round(F.col("target") * F.col("blocks") / F.col("source_size"))).cast("long"))
            .select("source_key", "source", "source_size", "target", "blocks", "slots"))


def lay_out(rows: DataFrame) -> DataFrame:
    """Add ``start``, the words of the same source before each row."""
    runs = rows.withColumn("run", F.struct("row.file", F.floor(F.col("row.place") / RUN_ROWS).alias("part")))
    before_run = (runs.groupBy("source_key", "run").agg(F.sum("size").alias("words"))
                  .select("source_key", "run", (F.sum("words").over(Window.partitionBy("source_key").orderBy("run"))
                                                - F.col("words")).alias("before")))
    in_run = F.sum("size").over(Window.partitionBy("source_key", "run").orderBy("row")) - F.col("size")
    return (runs.withColumn("in_run", in_run).join(before_run, ["source_key", "run"])
            .withColumn("start", F.col("before") + F.col("in_run")).drop("run", "before", "in_run"))


def block_of_slot(slot: Column, blocks: Column, source_key: Column) -> Column:
    """The block that a slot takes: a permutation of the block numbers for each source and pass."""
    wide = "decimal(19,0)"
    turn = F.floor(slot / blocks)
    prime = F.element_at(F.array(*map(F.lit, PRIMES)), (F.pmod(F.xxhash64(source_key, turn), F.lit(len(PRIMES))) + 1).cast("int"))
    shift = F.pmod(F.xxhash64(turn, source_key), blocks)
    return (((slot % blocks).cast(wide) * (prime % blocks).cast(wide) + shift) % blocks.cast(wide)).cast("long")


def plan_mix(rows: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents' pieces, and the blocks that the mix takes.

    Pieces: (row, source_key, block, first, words), ``first`` being the piece's first word in its
    document. Slots: (shard, source_key, slot, block).
    """
    end = F.col("start") + F.col("size")
    pieces = (lay_out(rows.where("size > 0"))
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS),
                                                        F.floor((end - 1) / BLOCK_WORDS))))
              .withColumn("from", F.greatest("start", F.col("block") * BLOCK_WORDS))
              .select("row", "source_key", "block", (F.col("from") - F.col("start")).alias("first"),
                      (F.least(end, (F.col("block") + 1) * BLOCK_WORDS) - F.col("from")).alias("words"),
                      (F.col("from") == F.col("block") * BLOCK_WORDS).alias("opens")))
    pieces = written(pieces, "pieces")
    # Every block stands for the slots with its own number in each pass.
    turns = F.explode(F.array(*[F.col("block") + n * F.col("blocks") for n in range(MOST_PASSES)]))
    slots = (pieces.where("opens").select("source_key", "block")
             .join(small(sources.select("source_key", "blocks", "slots")), "source_key")
             .select("source_key", "blocks", "slots", turns.alias("slot")).where("slot < slots")
             .select(F.pmod(F.xxhash64("slot", "source_key"), F.lit(SHARDS)).alias("shard"), "source_key", "slot",
                     block_of_slot(F.col("slot"), F.col("blocks"), F.col("source_key")).alias("block")))
    return pieces.drop("opens"), slots


def taken_pieces(pieces: DataFrame, slots: DataFrame) -> DataFrame:
    """The pieces with ``times``, how often the mix takes their block."""
    times = slots.groupBy("source_key", "block").agg(F.count("*").alias("times"))
    return pieces.join(times, ["source_key", "block"], "left").withColumn("times", F.coalesce("times", F.lit(0)))


def source_key(source: str | Column) -> Column:
    """The source as a key that is never null."""
    source = F.col(source) if isinstance(source, str) else source
    return F.when(source.isNull(), "null").otherwise(F.concat(F.lit("="), source.cast("string")))


def sized_rows(whole: DataFrame, text: str, source: str, *columns: Column) -> DataFrame:
    """Source and number of words of each identified document, written once.

    Rows are told apart, and later laid end to end, by file and place, so the mix does not depend on how
    many tasks read them.
    """
    origin = F.col("doc")[source]
    return written(whole.select("row", *columns, source_key(origin).alias("source_key"), origin.alias("source"),
                                word_count(F.col("doc")[text]).alias("size")), "sizes")


def measure_mix(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target, taken.

    Documents without words are never taken. A null source is a source of its own and comes last.
    Null and repeated ids keep one row each, other columns are ignored, and an empty table gives no
    rows. The same rows in the same files give the same mix.
    """
    rows = sized_rows(identified(docs, "mix"), text, source, F.col("doc")[doc_id].alias("doc_id"))
    sources = written(source_targets(rows), "sources")
    taken = (taken_pieces(*plan_mix(rows, sources)).groupBy("row")
             .agg(F.sum(F.col("words") * F.col("times")).alias("taken")))
    return (rows.join(taken, "row", "left").join(small(sources.drop("source")), "source_key")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def spaced_words(text: Column) -> Column:
    """The words of a text, each with the white space after it."""
    return F.regexp_extract_all(text_or_empty(text), F.lit(rf"[^\x20\x09-\x0D]+(?:{SPACES})?"), F.lit(0))


def mix_blocks(docs: DataFrame, text: str = "text", source: str = "source") -> DataFrame:
    """The mix as blocks dealt to output shards: shard, source, slot, block, text.

    Each block has BLOCK_WORDS words, which may come from several documents of a source; the last one of a
    source may be shorter. Write it with ``partitionBy("shard")`` for shards that each hold the sources in
    about their target shares. Odd input is handled as in :func:`measure_mix`.
    """
    whole = identified(docs, "mix")
    rows = sized_rows(whole, text, source)
    sources = written(source_targets(rows), "sources")
    pieces, slots = plan_mix(rows, sources)
    parts = F.transform("pieces", lambda p: F.struct(p["source_key"].alias("source_key"), p["block"].alias("block"), F.array_join(
        F.slice("words", (p["first"] + 1).cast("int"), p["words"].cast("int")), "").alias("text")))
    cut = (whole.select("row", spaced_words(F.col("doc")[text]).alias("words"))
           .join(pieces.groupBy("row").agg(F.collect_list(F.struct("source_key", "block", "first", "words")).alias("pieces")), "row")
           .select("row", F.inline(parts)))
    blocks = (cut.groupBy("source_key", "block").agg(F.sort_array(F.collect_list(F.struct("row", "text"))).alias("parts"))
              .select("source_key", "block", F.array_join(F.transform("parts", lambda p: F.rtrim(p["text"])), " ").alias("text")))
    return (slots.join(blocks, ["source_key", "block"]).join(small(sources.select("source_key", "source")), "source_key")
            .select("shard", "source", "slot", "block", "text"))


def mix_documents(docs: DataFrame, text: str = "text", source: str = "source", n_chars: str = "n_chars") -> DataFrame:
    """The mixed corpus, with the columns of the documents.

    A document appears once for each pass that takes any of its blocks, with the words of those
    blocks in order; a pass that takes all of them leaves the text as it is. ``n_chars``, where there
    is such a column, follows the text. Odd input is handled as in :func:`measure_mix`.
    """
    whole = identified(docs, "mix")
    rows = sized_rows(whole, text, source)
    sources = written(source_targets(rows), "sources")
    pieces = (taken_pieces(*plan_mix(rows, sources)).groupBy("row")
              .agg(F.sort_array(F.collect_list(F.struct("first", "words", "times"))).alias("pieces")))
    turn = F.explode(F.sequence(F.lit(1), F.array_max("pieces.times"))).alias("turn")
    passes = pieces.where(F.array_max("pieces.times") > 0).select("row", "pieces", turn)

    content = text_or_empty(F.col("doc")[text])
    parts = F.transform(F.array(spaced_words(content)), lambda words: F.array_join(F.transform(
        F.filter("pieces", lambda p: p["times"] >= F.col("turn")),
        lambda p: F.array_join(F.slice(words, (p["first"] + 1).cast("int"), p["words"].cast("int")), "")), ""))[0]
    taken = F.when(F.array_min("pieces.times") >= F.col("turn"), content).otherwise(parts)
    mixed = whole.join(passes, "row").select("doc", taken.alias("taken"))
    columns = {text: F.col("taken"), n_chars: F.length("taken").cast("long")}
    return mixed.select(*[columns.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
