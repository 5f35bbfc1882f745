"""Character histories as validity periods (gaps and islands over fetches).

A plain ``Window.partitionBy("id")`` would put every fetch of a character in
one task, and a character polled on its own can hold a large share of all
rows. Instead each id's fetches are cut into time buckets (an hour by
default): row-level windows run per (id, bucket), and the only per-id windows
run over one summary row per bucket. The hand-over between buckets (the last
value before a bucket, the position of its first row, the next period's
start) comes from those summaries, so no task ever holds more than one
bucket of one id.

The same machinery serves the status history, the type-2 history of all
cleaned attributes, the compaction of record tables and the residence history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.functions.ids import strict_int
from layercake.functions.text import clean_text, recode
from layercake.model import CHARACTER_TEXT, GENDER_CODES, GENDER_FALLBACK
from layercake.operators.bridges import url_list_ids

HOUR_MICROS = 3_600_000_000
WEEK_MICROS = 7 * 24 * HOUR_MICROS
#: A character with at least this share of all fetches is busy.
BUSY_SHARE = 1e-4
#: The one bin of characters that are not busy.
ALL_TIME = -1 << 63


def _bucket(ts: Column, micros: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(micros))


def status_history(character_records: DataFrame, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """One row per period of unchanged cleaned status: id, status, valid_from, valid_to, fetches.

    Fetches are the distinct fetched_at values of an id (copies collapse);
    status is cleaned as in the character dimension ('' or NULL -> 'unknown',
    outer spaces stripped). valid_to is the next period's valid_from, NULL for
    the last one.
    """
    values = {"status": clean_text("status", "unknown")}
    return validity_periods(character_records, values, bucket_micros).drop("last_fetched_at")


def attribute_history(character_records: DataFrame, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Type-2 history of the cleaned character attributes (name, status, type, gender).

    A new period starts whenever any of them changes between successive fetches.
    """
    values = {out: clean_text(src, d) for src, out, d in CHARACTER_TEXT}
    values["gender"] = recode("gender", GENDER_CODES, GENDER_FALLBACK)
    return validity_periods(character_records, values, bucket_micros).drop("last_fetched_at")


def compact(records: DataFrame, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """One row per version of each record: id, its content, first_fetched_at, last_fetched_at, fetches.

    Successive fetches with the same content (all columns but id and the fetch time) are one
    version. ``records`` may be a compacted table itself, which stays as it is.
    """
    if "first_fetched_at" in records.columns:
        records = records.withColumnRenamed("first_fetched_at", "fetched_at")
    else:
        records = records.withColumns({"last_fetched_at": F.col("fetched_at"), "fetches": F.lit(1)})
    content = [c for c in records.columns if c not in ("id", "fetched_at", "last_fetched_at", "fetches")]
    versions = validity_periods(records, {c: F.col(c) for c in content}, bucket_micros, "last_fetched_at", "fetches")
    return versions.select("id", *content, F.col("valid_from").alias("first_fetched_at"), "last_fetched_at", "fetches")


def residence_history(character_records: DataFrame, location_records: DataFrame, bin_micros: int = WEEK_MICROS) -> DataFrame:
    """Who lived where with which status: location_id, character_id, status, valid_from, valid_to (NULL if open).

    A row is a longest stretch of time in which the location's latest record lists the
    character and the character's cleaned status stays the same. Stretches of both kinds meet
    by character. Those of a character that holds a large share of all fetches also meet in bins of
    time, so that they are compared only with others of the same weeks.
    """
    ids = F.transform(url_list_ids("residents", "location residents"), lambda i: strict_int(i, "resident id"))
    nobody = F.array().cast("array<int>")
    lists = validity_periods(location_records, {"residents": F.coalesce(F.array_sort(F.array_distinct(ids)), nobody)})
    # A resident comes with the first list that has it and goes with the end of each; if the next has it too, it stays.
    turns = F.array(F.struct(F.col("valid_from").alias("fetched_at"), F.lit(True).alias("present")),
                    F.struct(F.col("valid_to").alias("fetched_at"), F.lit(False).alias("present")))
    moves = lists.select("id", F.explode("residents").alias("character_id"), turns.alias("turns")) \
        .select(F.struct("id", "character_id").alias("id"), F.inline("turns")).filter(F.col("fetched_at").isNotNull())
    stays = validity_periods(moves, {"present": F.col("present")}).filter("present").select(
        strict_int("id.id", "location id").alias("location_id"), "id.character_id", "valid_from", "valid_to")
    statuses = status_history(character_records).select(
        strict_int("id", "character id").alias("character_id"), "status", "valid_from", "valid_to")

    # Finds every busy character, and at most 10,000 ids in all.
    busy = character_records.stat.freqItems(["id"], BUSY_SHARE).first()[0]
    ends = [t.agg(F.max(F.unix_micros("fetched_at"))).first()[0] or 0 for t in (character_records, location_records)]

    stay, state = (in_bins(periods, busy, max(ends), bin_micros).alias(name) for periods, name in ((stays, "stay"), (statuses, "state")))
    start = F.greatest("stay.valid_from", "state.valid_from")
    end = F.least("stay.valid_to", "state.valid_to")  # NULL only if both are open
    meet = (F.col("stay.character_id") == F.col("state.character_id")) & (F.col("stay.bin") == F.col("state.bin")) \
        & ((F.col("stay.bin") == ALL_TIME) | (_bucket(start, bin_micros) == F.col("stay.bin"))) & (end.isNull() | (start < end))
    return stay.join(state, meet).select("location_id", "stay.character_id", "status", start.alias("valid_from"), end.alias("valid_to"))


def in_bins(periods: DataFrame, busy: list[int], end: int, bin_micros: int = WEEK_MICROS) -> DataFrame:
    """``periods`` once for each bin of time that they touch until ``end`` (in microseconds), or just once if not of a ``busy`` character."""
    last = F.coalesce(F.unix_micros("valid_to") - 1, F.lit(end))
    bins = F.sequence(_bucket(F.col("valid_from"), bin_micros), F.floor(last / bin_micros))
    return periods.withColumn("bin", F.explode(F.when(F.col("character_id").isin(busy), bins).otherwise(F.array(F.lit(ALL_TIME)))))


def validity_periods(records: DataFrame, values: dict[str, Column], bucket_micros: int = HOUR_MICROS,
                     until: str = "fetched_at", count: str | None = None) -> DataFrame:
    """Periods of unchanged ``values`` per id over its distinct fetch times.

    Output: id, the value columns, valid_from, valid_to (next period's start or
    NULL), last_fetched_at and fetches (distinct fetch times in the period). Rows may stand for
    ``count`` fetches each, the last of them at ``until``.
    """
    names = list(values)
    fetches = (records
               .select("id", F.col("fetched_at").alias("ts"), F.col(until).alias("until"),
                       (F.col(count) if count else F.lit(1)).cast("bigint").alias("n"),
                       F.struct(*[v.alias(n) for n, v in values.items()]).alias("value"))
               .groupBy("id", "ts").agg(F.max("value").alias("value"), F.max("until").alias("until"), F.max("n").alias("n"))
               .withColumn("b", _bucket(F.col("ts"), bucket_micros)))

    by_id = Window.partitionBy("id").orderBy("b")
    before = (Window.unboundedPreceding, -1)
    buckets = fetches.groupBy("id", "b").agg(
        F.sum("n").alias("n"), F.max_by("value", "ts").alias("last_value"), F.max_by("until", "ts").alias("last_until"))
    buckets = buckets.select(
        "id", "b",
        F.lag("last_value").over(by_id).alias("value_before"),
        F.lag("last_until").over(by_id).alias("until_before"),
        F.coalesce(F.sum("n").over(by_id.rowsBetween(*before)), F.lit(0)).alias("fetches_before"),
        F.sum("n").over(Window.partitionBy("id")).alias("total"),
        F.max("last_until").over(Window.partitionBy("id")).alias("end"),
    )

    in_bucket = Window.partitionBy("id", "b").orderBy("ts")
    rows = fetches.select("id", "b", "ts", "value",
                          F.lag("value").over(in_bucket).alias("prev_in_bucket"),
                          F.lag("until").over(in_bucket).alias("prev_until"),
                          F.coalesce(F.sum("n").over(in_bucket.rowsBetween(*before)), F.lit(0)).alias("past"))
    rows = rows.join(buckets, ["id", "b"])
    previous = F.coalesce(F.col("prev_in_bucket"), F.col("value_before"))
    # ``pos`` is how many fetches came before, ``seen`` the time of the last of them.
    starts = rows.filter(previous.isNull() | ~previous.eqNullSafe(F.col("value"))).select(
        "id", "b", "value", F.col("ts").alias("valid_from"), (F.col("fetches_before") + F.col("past")).alias("pos"),
        F.coalesce("prev_until", "until_before").alias("seen"), "total", "end")

    start = F.struct("valid_from", "pos", "seen")
    next_in_bucket = F.lead(start).over(Window.partitionBy("id", "b").orderBy("valid_from"))
    starts = starts.withColumn("next_in_bucket", next_in_bucket)
    firsts = starts.groupBy("id", "b").agg(F.min(start).alias("first"))
    firsts = firsts.select("id", "b", F.lead("first").over(by_id).alias("next_bucket_first"))
    periods = starts.join(firsts, ["id", "b"])
    nxt = F.coalesce(F.col("next_in_bucket"), F.col("next_bucket_first"))
    return periods.select(
        "id", *[F.col("value").getField(n).alias(n) for n in names], "valid_from",
        nxt.getField("valid_from").alias("valid_to"),
        F.coalesce(nxt.getField("seen"), F.col("end")).alias("last_fetched_at"),
        (F.coalesce(nxt.getField("pos"), F.col("total")) - F.col("pos")).alias("fetches"),
    )


CHARACTER_STATUS_HISTORY_SQL = """
WITH f AS (SELECT id, fetched_at AS ts, max(trim(coalesce(nullif(status, ''), 'unknown'), ' ')) AS status
           FROM character_records GROUP BY id, fetched_at),
m AS (SELECT *, CASE WHEN lag(status) OVER (PARTITION BY id ORDER BY ts) IS DISTINCT FROM status
                     THEN 1 ELSE 0 END AS boundary FROM f),
g AS (SELECT *, sum(boundary) OVER (PARTITION BY id ORDER BY ts) AS grp FROM m),
p AS (SELECT id, grp, any_value(status) AS status, min(ts) AS valid_from, count(*) AS fetches
      FROM g GROUP BY id, grp)
SELECT id, status, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       CAST(fetches AS BIGINT) AS fetches
FROM p
"""

CHARACTER_ATTRIBUTE_HISTORY_SQL = """
WITH c AS (SELECT id, fetched_at AS ts,
                  max(struct_pack(
                    character_name := trim(coalesce(nullif(name, ''), 'unknown'), ' '),
                    status := trim(coalesce(nullif(status, ''), 'unknown'), ' '),
                    type := trim(coalesce(nullif(type, ''), 'unkown'), ' '),
                    gender := CASE WHEN upper(gender) IN ('MALE', 'M') THEN 'male'
                                   WHEN upper(gender) IN ('FEMALE', 'F') THEN 'female' ELSE 'unkown' END)) AS v
           FROM character_records GROUP BY id, fetched_at),
m AS (SELECT *, CASE WHEN lag(v) OVER (PARTITION BY id ORDER BY ts) IS DISTINCT FROM v THEN 1 ELSE 0 END AS boundary
      FROM c),
g AS (SELECT *, sum(boundary) OVER (PARTITION BY id ORDER BY ts) AS grp FROM m),
p AS (SELECT id, grp, any_value(v) AS v, min(ts) AS valid_from, count(*) AS fetches FROM g GROUP BY id, grp)
SELECT id, v.character_name, v.status, v.type, v.gender, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to, CAST(fetches AS BIGINT) AS fetches
FROM p
"""

RECORD_HISTORY_COMPACTION_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, id, min(ts) AS first_fetched_at, max(ts) AS last_fetched_at, CAST(count(*) AS BIGINT) AS fetches
FROM (SELECT *, sum(boundary) OVER (PARTITION BY id ORDER BY ts) AS version
      FROM (SELECT *, CASE WHEN lag(v) OVER (PARTITION BY id ORDER BY ts) IS DISTINCT FROM v THEN 1 ELSE 0 END AS boundary
            FROM (SELECT id, fetched_at AS ts, any_value(struct_pack({", ".join(f"{c} := {c}" for c in content)})) AS v
                  FROM {table} GROUP BY id, fetched_at)))
GROUP BY id, version""" for table, content in {
    "character_records": ("name", "status", "type", "gender", "image"),
    "episode_records": ("name", "air_date", "episode", "characters"),
    "location_records": ("name", "type", "dimension", "residents")}.items())

CHARACTER_LOCATION_HISTORY_SQL = f"""
WITH states AS ({CHARACTER_STATUS_HISTORY_SQL}),
lists AS (SELECT id, ts, residents, row_number() OVER w AS i, lead(ts) OVER w AS until
          FROM (SELECT id, fetched_at AS ts, any_value(residents) AS residents FROM location_records GROUP BY id, fetched_at)
          WINDOW w AS (PARTITION BY id ORDER BY ts)),
listed AS (SELECT DISTINCT CAST(id AS INTEGER) AS location_id, CAST(string_split(u, '/')[6] AS INTEGER) AS character_id, i, ts, until
           FROM (SELECT *, unnest(residents) AS u FROM lists)),
runs AS (SELECT *, i - row_number() OVER (PARTITION BY location_id, character_id ORDER BY i) AS run FROM listed),
stays AS (SELECT location_id, character_id, min(ts) AS came, CASE WHEN count(*) = count(until) THEN max(until) END AS went
          FROM runs GROUP BY location_id, character_id, run)
SELECT location_id, character_id, status, greatest(came, valid_from) AS valid_from, least(went, valid_to) AS valid_to
FROM stays JOIN states ON states.id = character_id
WHERE came < coalesce(valid_to, 'infinity') AND valid_from < coalesce(went, 'infinity')
"""
