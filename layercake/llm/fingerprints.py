"""Fingerprints of weighted word sets by consistent weighted sampling.

For each of ``samples`` draws and each word, three random numbers depend only on the
draw and the word: r and c from a gamma distribution of shape 2, b uniform. With the
word's count w, t = floor(ln(w) / r + b) and a = c / exp(r (t + 1 - b)); the word with
the smallest a is the sample. Two texts agree in a sample with a probability equal to
their generalised Jaccard similarity, the sum of smaller counts over that of larger
ones. As a depends on nothing but draw, word and t, it stands for the sample itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.llm.tables import documents

SAMPLES = 32
_DIGITS = 4  # hexadecimal digits that stand for a sample


def _uniform(bits: Column) -> Column:
    """32 bits to a number between 0 and 1, never 0 or 1."""
    return (bits.cast("double") + 0.5) / float(1 << 32)


def _halves(h: Column) -> tuple[Column, Column]:
    return F.shiftrightunsigned(h, 32), h.bitwiseAND(F.lit((1 << 32) - 1))


def _log_draw(term: Column, draw: int, log_weight: Column) -> Column:
    """ln(a) for one word and draw; null where the weight is 0 (its logarithm null)."""
    h1 = F.xxhash64(term, F.lit(draw))
    h2 = F.xxhash64(h1)
    (a, b), (c, d) = _halves(h1), _halves(h2)
    r = -F.ln(_uniform(a) * _uniform(b))
    log_c = F.ln(-F.ln(_uniform(c) * _uniform(d)))
    shift = _uniform(_halves(F.xxhash64(h2))[0])
    return log_c - r * (F.floor(log_weight / r + shift) + 1 - shift)


def _digits(samples: list[Column]) -> Column:
    bits = 4 * _DIGITS
    return F.concat(*(F.lpad(F.lower(F.hex(F.shiftrightunsigned(F.xxhash64(s), 64 - bits))), _DIGITS, "0")
                      for s in samples))


def likeness(one: Column, other: Column, samples: int = SAMPLES) -> Column:
    """Share of samples in which two fingerprints agree: the estimated similarity."""
    def same(i: int) -> Column:
        return (F.substring(one, i * _DIGITS + 1, _DIGITS) == F.substring(other, i * _DIGITS + 1, _DIGITS)).cast("int")
    return sum((same(i) for i in range(1, samples)), same(0)) / float(samples)


def fingerprint(texts: DataFrame, keys: list[str], columns: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of one or more text columns of each row.

    ``keys`` identify a row; ``columns`` maps each text column to the name of its
    fingerprint. Returns keys and fingerprints. Texts without words (null or empty too)
    share one fingerprint. If ``texts`` is already partitioned by some of ``keys``,
    nothing is shuffled.
    """
    named = list(columns)
    sides = F.explode(F.array(*(F.struct(F.lit(i).alias("side"), F.coalesce(c, F.lit("")).alias("text"))
                                for i, c in enumerate(named)))).alias("of")
    words = texts.select(*keys, sides).select(
        *keys, "of.side", F.explode(F.split("of.text", r"[\x20\x09-\x0D]+")).alias("word"))
    # An empty word marks rows without any; its weight is 0, so it is never drawn.
    terms = words.groupBy(*keys, F.xxhash64("word").alias("term"), (F.col("word") == "").alias("none")).agg(
        *(F.sum((F.col("side") == i).cast("int")).alias(f"n{i}") for i in range(len(named))))
    terms = terms.select(*keys, "term", *(
        F.when(~F.col("none"), F.ln(f"n{i}")).alias(f"w{i}") for i in range(len(named))))
    drawn = terms.groupBy(*keys).agg(*(
        F.min(_log_draw(F.col("term"), s, F.col(f"w{i}"))).alias(f"s{i}_{s}")
        for s in range(samples) for i in range(len(named))))
    return drawn.select(*keys, *(
        _digits([F.col(f"s{i}_{s}") for s in range(samples)]).alias(columns[c]) for i, c in enumerate(named)))


def _range_starts(ids: DataFrame, docs_per_range: int, max_ranges: int) -> list[int]:
    """Ascending ids, each the smallest of its range; at most ``max_ranges``, of about equal row counts."""
    n = ids.count()
    ranges = min(max_ranges, n // docs_per_range + 1)
    cuts = ids.agg(F.percentile_approx("at", [i / ranges for i in range(1, ranges)] or [0.5], 10 * ranges)).first()[0]
    firsts = ids.groupBy(_range_of(F.col("at"), sorted(set(cuts or [])))).agg(F.min("at").alias("first")).collect()
    return sorted(r["first"] for r in firsts)


def _range_of(value: Column, starts: list[int]) -> Column:
    """How many of the ascending ``starts`` are not above ``value``, by bisection."""
    table = F.array(*(F.lit(s).cast("long") for s in starts))
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(len(starts).bit_length()))))
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        F.get(table, n + step - 1) <= value, n + step).otherwise(n))


def with_next_text(docs: DataFrame, docs_per_range: int = 500, max_ranges: int = 10_000) -> DataFrame:
    """Each document (doc_id, text) with the text of the next by doc_id, after the last the first.

    The ids are cut into ranges that tasks sort on their own. The first document of a
    range also visits the range before it (``guest``), so that none lacks its next one.
    Returns range, nth (place in the range), guest, doc_id, text and next_text. Null ids
    come first; rows that share an id follow one another in the order of their texts.
    """
    lowest = -(1 << 63)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(lowest)).alias("at"))
    starts = _range_starts(rows.select("at"), docs_per_range, max_ranges)
    own = _range_of(F.col("at"), starts)
    before = F.when(F.col("range") == 1, F.lit(len(starts))).otherwise(F.col("range") - 1)
    is_first = F.get(F.array(*(F.lit(s).cast("long") for s in starts)), F.col("range") - 1) == F.col("at")
    visits = F.array(F.struct(F.col("range"), F.lit(False).alias("guest")),
                     F.struct(before.alias("range"), F.lit(True).alias("guest")))
    placed = rows.withColumn("range", own) \
        .withColumn("visit", F.explode(F.slice(visits, F.lit(1), F.when(is_first, 2).otherwise(1)))) \
        .select("visit.range", "visit.guest", "doc_id", "at", "text")
    order = Window.partitionBy("range").orderBy("guest", "at", "text")
    return placed.select("range", F.row_number().over(order).alias("nth"), "guest", "doc_id", "text",
                         F.lead("text").over(order).alias("next_text"))


def edit_likeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well fingerprints tell an edited copy from another document, for every document.

    The edited copy has its last quarter replaced by the beginning of the next document.
    """
    pairs = with_next_text(documents(spark, source_dir))
    n = F.char_length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), n - quarter),
                      F.substr(F.coalesce("next_text", F.lit("")), F.lit(1), quarter))
    pairs = pairs.withColumn("edited", edited)
    prints = fingerprint(pairs, ["range", "nth"], {"text": "fingerprint", "edited": "edited_fingerprint"})
    about = pairs.select("range", "nth", "guest", "doc_id", n.cast("long").alias("n_chars"),
                         F.sha2("edited", 256).alias("edited_sha256"))
    following = F.lead("fingerprint").over(Window.partitionBy("range").orderBy("nth"))
    return about.join(prints, ["range", "nth"]).withColumn("next_fingerprint", following).filter(~F.col("guest")) \
        .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
