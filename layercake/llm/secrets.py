"""Finding secrets in texts, with a random forest that removes false alarms.

A candidate is a long run of key characters, digits among them; a word may have many. The forest
looks at its length, at how its characters follow one another, at how much of it is
made of the corpus's own words, at whether it is part of a path, and at the words next
to it. It learns from labelled findings. Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.tables import documents, let, stored

#: A run of key characters with a digit, of 16 at least, or 8 right after an equals sign; padding may follow.
_RUN = r"(?=[A-Za-z_+/\-]*[0-9])[A-Za-z0-9_+/\-]"
KEY = rf"(?:(?<![A-Za-z0-9_+/\-]){_RUN}{{16,}}|(?<==[\"'`]?){_RUN}{{8,}})={{0,2}}"
#: Words that name a secret, and words that name harmless values of the same looks.
SECRET_NAMES = r"(?i)token|secret|passw|api.?key|access.?key|private.?key|auth|bearer|credential"
HARMLESS_NAMES = r"(?i)sha\d*|md5|commit|checksum|digest|uuid|version|example|sample|isbn|phone|card"
#: A word of nothing but letters, in lower case, between blanks; signs may stand around it.
WHOLE_WORD = r"(?<!\S)[^\p{L}\p{N}\s]*+([a-z]{3,}+)[^\p{L}\p{N}\s]*+(?!\S)"
NEAR = 40  # characters of a word on each side of a key that tell what it is

FEATURES = ("length", "digits", "capitals", "digit_letter", "letter_digit", "case_changes", "repeats", "vowel_turns",
            "covered", "in_path", "after_secret_name", "after_harmless_name", "assigned", "quoted")


def _keys(word: Column, before: Column) -> Column:
    """All keys in ``word``, in order: (nth, key, before, word), each with its own surroundings."""
    def each(gaps: Column) -> Column:
        def ahead(i: Column) -> Column:
            return F.right(F.get(gaps, i), F.lit(NEAR))

        def lead(i: Column) -> Column:
            return F.when(i == 0, F.concat(before, F.lit(" "), ahead(i))).otherwise(ahead(i))

        # In id:secret only a sign parts the second key from the first, so both go by the same name.
        return F.transform(F.regexp_extract_all(word, F.lit(KEY), F.lit(0)), lambda key, i: F.struct(
            (i + 1).alias("nth"), key.alias("key"),
            F.when((i == 0) | ahead(i).rlike("[A-Za-z]"), lead(i)).otherwise(F.concat(lead(i - 1), ahead(i))).alias("before"),
            F.concat(ahead(i), key, F.left(F.get(gaps, i + 1), F.lit(NEAR))).alias("word")))

    return let(F.split(word, KEY, -1), each)


def candidates(docs: DataFrame) -> DataFrame:
    """Every candidate in ``docs``: doc_id, position (word number), nth (in its word), key, before, word.

    ``before`` is the text ahead of the key: for the first one in a word with the two words
    ahead, for later ones from the last key on. ``word`` is the key with what adjoins it.
    """
    found = docs.filter(F.col("text").rlike(KEY))  # most texts have none and end here
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    near = let(words, lambda ws: F.filter(F.transform(ws, lambda w, i: F.when(w.rlike(KEY), F.struct(
        i.alias("position"), w.alias("whole"),
        F.concat_ws(" ", F.get(ws, i - 2), F.get(ws, i - 1)).alias("ahead")))), lambda f: f.isNotNull()))
    return found.select("doc_id", F.inline(near)).select("doc_id", "position", F.inline(_keys(F.col("whole"), F.col("ahead"))))


def _coverage(found: DataFrame, docs: DataFrame, min_count: int, min_share: float) -> DataFrame:
    """For each key, the share of its characters in runs of letters that are words of the corpus.

    Only whole words count, and equal texts count once: else a key in many copies would be its own word.
    """
    parts = stored(found.select("key").distinct().select(
        "key", F.explode(F.regexp_extract_all(F.lower("key"), F.lit("([a-z]{3,})"))).alias("part")), "key_parts")
    texts = docs.filter(F.col("text").isNotNull()).withColumn("of", F.xxhash64("text"))
    least = max(min_count, min_share * texts.select("of").distinct().count())
    whole = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WHOLE_WORD), F.lit(1)))
    words = texts.select("of", F.explode(whole).alias("part")).join(parts.select("part").distinct(), "part") \
        .distinct().groupBy("part").agg(F.count("*").alias("n")).filter(F.col("n") >= least)
    return parts.join(words, "part").groupBy("key").agg(
        (F.sum(F.char_length("part")) / F.first(F.char_length("key"))).alias("covered"))


def describe(docs: DataFrame, min_count: int = 5, min_share: float = 1e-4) -> DataFrame:
    """``candidates`` with their ``FEATURES``.

    A word of the corpus is in at least ``min_count`` different texts, and in ``min_share`` of them.
    """
    found = stored(candidates(docs), "secret_candidates")
    covered = stored(_coverage(found, docs, min_count, min_share), "key_coverage")

    def rate(pattern: str) -> Column:
        return F.regexp_count("key", F.lit(pattern)) / F.col("length")

    return found.join(covered, "key", "left").withColumn("length", F.char_length("key").cast("double")).withColumns({
        "covered": F.coalesce("covered", F.lit(0.0)),
        "digits": rate("[0-9]"), "capitals": rate("[A-Z]"),
        "digit_letter": rate("[0-9](?=[A-Za-z])"), "letter_digit": rate("[A-Za-z](?=[0-9])"),
        "case_changes": rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"), "repeats": rate(r"(.)(?=\1)"),
        "vowel_turns": rate("(?i)[aeiou](?=[b-df-hj-np-tv-z])"),
        "in_path": F.col("word").rlike(r"://|/[^/]+/|\.\w{2,4}$").cast("double"),
        "after_secret_name": F.concat("before", "key").rlike(SECRET_NAMES).cast("double"),
        "after_harmless_name": F.concat("before", "key").rlike(HARMLESS_NAMES).cast("double"),
        "assigned": F.concat("before", "key").rlike(r"[=:]\s*\W*\w[^=:]*=*$").cast("double"),
        "quoted": F.col("word").rlike("[\"'`]").cast("double"),
    })


def weak_labels(described: DataFrame) -> DataFrame:
    """Findings whose context settles what they are: ``described`` with ``label`` 1 (secret) or 0.

    A value assigned to the name of a secret is one, if it mixes letters and digits. Plain
    numbers, values named as harmless and values made of ordinary words are not.
    """
    mixed = (F.col("digits") > 0.1) & (F.col("digits") < 0.9) & (F.col("covered") < 0.5)
    label = F.when((F.col("after_harmless_name") > 0) | (F.col("covered") >= 0.5) | (F.col("digits") == 1), 0.0) \
        .when((F.col("after_secret_name") > 0) & (F.col("assigned") > 0) & mixed, 1.0)
    return described.withColumn("label", label).filter(F.col("label").isNotNull())


def scan(docs: DataFrame, labelled=weak_labels, max_rows: int = 20_000, trees: int = 30, seed: int = 42) -> DataFrame:
    """Candidates of ``docs`` (doc_id, text) with the probability of being a secret.

    ``labelled`` turns described candidates into labelled findings with the same features;
    the forest is fitted on at most ``max_rows`` of each label, drawn by a seeded hash.
    Returns doc_id, position (word number), nth (key of that word), length, masked (the first four characters), probability and
    is_secret. Without findings of both labels nothing is removed: probability is null and
    is_secret true. Null and empty texts have no candidates, repeated rows repeat theirs,
    null ids are kept, and other columns are ignored.
    """
    described = stored(describe(docs.select("doc_id", "text")), "described_candidates")
    findings = labelled(described)
    draw = F.xxhash64(F.lit(seed), "key", "doc_id", "position", "nth")
    drawn = [findings.filter(F.col("label") == i).orderBy(draw).limit(max_rows) for i in (0, 1)]
    sample = stored(drawn[0].unionByName(drawn[1]).select("label", *FEATURES), "labelled_findings")
    about = ["doc_id", "position", "nth", F.col("length").cast("int").alias("length"),
             F.concat(F.substring("key", 1, 4), F.lit("...")).alias("masked")]
    if sample.select("label").distinct().count() < 2:
        return described.select(*about, F.lit(None).cast("double").alias("probability"), F.lit(True).alias("is_secret"))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed, cacheNodeIds=False).fit(assembler.transform(sample))
    probability = vector_to_array("probability")[1]
    return forest.transform(assembler.transform(described)).select(
        *about, probability.alias("probability"), (probability >= 0.5).alias("is_secret"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every candidate secret in every document, with the forest's verdict."""
    return scan(documents(spark, source_dir))
