"""Mixing sources to target weights with repeats, in blocks of equal token counts.

Blocks are apportioned to sources by highest quotients (Sainte-Laguë): a source's
k-th block has priority target / (2k - 1). Only the few blocks near the cut are
ranked; all earlier ones are certain. A source's blocks are spread evenly over its
shards, laid end to end, so that the shards together take exactly the source's quota. A
source that is due less than one block gets a part of one. Within a shard, documents lie end to end in a seeded order, blocks are taken from a seeded
start on, and after the last block the first follows again. So no shard is larger
than one task handles, and no block is ever listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.llm.tables import documents, put_back, set_aside, stored, word_count


def source_targets(sizes: DataFrame, max_repeats: int) -> DataFrame:
    """Adds ``target`` to one row per source (source, weight, source_size).

    Targets share the total size by weight. One above ``max_repeats`` times its
    source's size stops there, and the others share the excess by weight.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("cap") / F.col("weight"), "weight", "cap")
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    # In order of cap / weight, capped sources come first. ``level`` is the size per unit of weight
    # left for a source and those after it, if all before are capped. It rises up to the first
    # source that isn't, and falls from there on, so its maximum is the level of all open sources.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(earlier), F.lit(0))) \
        / F.sum("weight").over(later)
    return sizes.withColumn("cap", F.col("source_size") * max_repeats).withColumn("level", level) \
        .withColumn("target", F.least(F.col("cap").cast("double"), F.max("level").over(everything) * F.col("weight"))) \
        .drop("cap", "level")


def block_quotas(targets: DataFrame, blocks_per_source: int, max_block: int) -> DataFrame:
    """Adds ``block`` (tokens in a block, the same for all) and ``quota`` (blocks) to ``source_targets``."""
    everything = Window.partitionBy()
    n, total = F.count("*").over(everything), F.sum("target").over(everything)
    sized = targets.withColumns({"n": n, "total": total}) \
        .withColumn("block", F.greatest(F.lit(1), F.least(
            F.lit(max_block), F.floor(F.col("total") / F.col("n") / blocks_per_source))).cast("long")) \
        .withColumn("seats", F.round(F.col("total") / F.col("block")).cast("long"))
    # The final divisor lies so close to a block that a source's quota differs from its
    # target in blocks by no more than this slack.
    slack = F.when(F.col("total") > 0, F.col("target") / F.col("total")).otherwise(0.0) * (F.col("n") / 2 + 1) + 1
    share = F.col("target") / F.col("block")
    sized = sized.withColumn("sure", F.greatest(F.floor(share - slack), F.lit(0)).cast("long")) \
        .withColumn("last", F.ceil(share + slack).cast("long")) \
        .withColumn("given", F.sum("sure").over(everything))
    ranked = sized.select("source", "target", "seats", "given", F.explode(F.sequence(F.col("sure") + 1, F.col("last") + 1)).alias("seat")) \
        .withColumn("rank", F.row_number().over(Window.orderBy(
            (F.col("target") / (2 * F.col("seat") - 1)).desc(), "source", "seat")))
    won = ranked.filter((F.col("rank") <= F.col("seats") - F.col("given")) & (F.col("target") > 0)) \
        .groupBy("source").agg(F.count("*").alias("won")).withColumnRenamed("source", "won_by")
    return sized.join(won, F.col("source").eqNullSafe(F.col("won_by")), "left").select(
        *targets.columns, "block", (F.col("sure") + F.coalesce("won", F.lit(0))).alias("quota"))


def shard_quotas(shards: DataFrame, max_repeats: int) -> DataFrame:
    """Adds ``take`` (tokens) to one row per shard (source, shard, all, source_size, target, block, quota).

    The shards of a source add up to its quota, or to its target if that is below one
    block, but never to more than ``max_repeats`` times its size; nor does any shard.
    """
    source = Window.partitionBy("source")
    so_far = source.orderBy("shard").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    due = F.when(F.col("target") < F.col("block"), F.round("target")).otherwise(F.col("quota") * F.col("block"))

    def up_to(place):
        blocks = F.round(F.ceil(F.col("due") / F.col("block")) * (place / F.col("source_size")))
        return F.least(blocks * F.col("block"), F.col("due"))

    placed = shards.filter(F.col("all") > 0).withColumn("due", F.least(due, F.col("source_size") * max_repeats).cast("long")) \
        .withColumn("end", F.sum("all").over(so_far)).withColumn("most", F.col("all") * max_repeats) \
        .withColumn("blocks", F.least(up_to(F.col("end")) - up_to(F.col("end") - F.col("all")), F.col("most")).cast("long"))
    # What a small shard can't take goes to the room that is left in all shards of the source.
    placed = placed.withColumn("room", F.col("most") - F.col("blocks")).withColumn("rooms", F.sum("room").over(so_far)) \
        .withColumn("lack", F.col("due") - F.sum("blocks").over(source)).withColumn("all_rooms", F.sum("room").over(source))

    def filled(room):
        return F.when(F.col("lack") > 0, F.round(F.col("lack") * (room / F.col("all_rooms")))).otherwise(0)

    more = filled(F.col("rooms")) - filled(F.col("rooms") - F.col("room"))
    return placed.select(*shards.columns, (F.col("blocks") + more).cast("long").alias("take"))


def mix(docs: DataFrame, weights: DataFrame, max_repeats: int = 3, seed: int = 42, blocks_per_source: int = 10_000,
        max_block: int = 256, shard_words: int = 100_000) -> DataFrame:
    """How much of each document of ``docs`` (doc_id, text, source) a mix by ``weights`` takes.

    ``weights`` has a positive weight for each source (null is a source too). The mix
    is as large as all documents together. Returns the columns of ``docs`` and size
    (words), source_size, target (of the source), taken (words, repeats counted), and how
    that is made up: ``copies`` of the whole text, and ``pieces``, an array of (first,
    words). These replace columns of the same names.

    Equal seeds give equal mixes. A text without words has size 0 and nothing of it is
    taken. Repeated rows and null ids are documents of their own; documents of a source
    without a weight are left out; an empty table gives an empty result.
    """
    sized = set_aside(docs, "doc_id", "source", "text").withColumn("size", word_count(F.col("text")))
    known = weights.select(F.col("source").alias("weighted"), "weight")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size")) \
        .join(known, F.col("source").eqNullSafe(F.col("weighted"))).drop("weighted")
    quotas = stored(block_quotas(source_targets(totals, max_repeats), blocks_per_source, max_block), "source_quotas")

    of_source = quotas.select(F.col("source").alias("quota_of"), "source_size", "target", "block", "quota")
    shards = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))

    def dealt(df):
        return df.join(of_source, F.col("source").eqNullSafe(F.col("quota_of"))).drop("quota_of") \
            .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")).withColumn("shard", F.pmod("draw", shards))

    about = ["source", "shard", "source_size", "target", "block", "quota"]
    takes = stored(shard_quotas(dealt(sized.select("doc_id", "source", "size")).groupBy(*about).agg(
        F.sum("size").alias("all")), max_repeats), "shard_quotas") \
        .select(F.col("source").alias("take_of"), F.col("shard").alias("take_at"), "all", "take")
    shard = Window.partitionBy("source", "shard")
    before = shard.orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt(sized).withColumn("at", F.coalesce(F.sum("size").over(before), F.lit(0))) \
        .join(takes, F.col("source").eqNullSafe(F.col("take_of")) & (F.col("shard") == F.col("take_at")), "left") \
        .withColumns({"all": F.coalesce("all", F.lit(0)), "take": F.coalesce("take", F.lit(0))})

    size, at, total, block = (F.col(c) for c in ("size", "at", "all", "block"))
    first = F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.ceil(total / block)) * block
    placed = placed.withColumn("copies", F.when(size > 0, F.floor(F.col("take") / total)).otherwise(0).cast("int")) \
        .withColumn("more", F.when(total > 0, F.col("take") % total).otherwise(0)) \
        .withColumn("start", F.when(total > 0, first).otherwise(0))

    def piece(start, stop):
        begin = F.greatest(start, at)
        return F.struct((begin - at).cast("int").alias("first"),
                        F.greatest(F.least(stop, at + size) - begin, F.lit(0)).cast("int").alias("words"))

    start, stop = F.col("start"), F.col("start") + F.col("more")
    pieces = F.filter(F.array(piece(start, F.least(stop, total)), piece(F.lit(0), stop - total)),
                      lambda p: p["words"] > 0)
    taken = F.col("copies") * size + F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["words"])
    return put_back(placed.withColumn("pieces", pieces).withColumn("taken", taken), docs,
                    "size", "source_size", "target", "taken", "copies", "pieces")


def mixed_texts(mixed: DataFrame) -> DataFrame:
    """The documents of a mix: a row for each copy, and for each piece one with only its words.

    Blanks after a word stay with it. The columns that ``mix`` has added are gone.
    """
    whole = F.struct(F.lit(0).alias("first"), F.lit(-1).alias("words"))
    rows = mixed.withColumn("piece", F.explode(F.concat(F.array_repeat(whole, F.col("copies")), F.col("pieces"))))
    # Cut before each word that follows a blank; blanks before the first word are no word of their own.
    words = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    part = F.array_join(F.slice(words, F.col("piece.first") + 1, F.greatest("piece.words", F.lit(0))), "")
    return rows.withColumn("text", F.when(F.col("piece.words") < 0, F.col("text")).otherwise(part)) \
        .drop("size", "source_size", "target", "taken", "copies", "pieces", "piece")


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights by turns: sources in code point order, null last, weigh ``cycle`` over and over."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select(
        "source", F.get(F.array(*map(F.lit, cycle)), turn % len(cycle)).alias("weight"))


def mixed_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighing 1, 2 and 3 by turns, takes from each document."""
    docs = documents(spark, source_dir)
    return mix(docs, cycled_weights(docs)).select("doc_id", "size", "source_size", "target", "taken")
