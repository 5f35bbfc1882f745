"""Analytic reports over the silver tables and gold views.

Each report is a grouped aggregation; Spark aggregates partially in every map
task before the shuffle, so hot characters (listed by most episodes) do not
concentrate rows in one task. Joins are pre-aggregated on their smaller side
where the report allows it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.functions.dates import parse_long_date, utc_instant
from layercake.functions.text import clean_text, empty_to_null, recode
from layercake.model import CHARACTER_TEXT, GENDER_CODES, GENDER_FALLBACK
from layercake.operators.bridges import checked_id_array, url_list_ids
from layercake.operators.views import SILVER_CTE

SEASON_CODE = r"^S[0-9]{2}E[0-9]{2}\z"


def season_of(code: Column | str) -> Column:
    """'S03' for an episode code shaped exactly like 'S03E07'; NULL otherwise."""
    code = F.col(code) if isinstance(code, str) else code
    return F.when(code.rlike(SEASON_CODE), F.substring(code, 1, 3))


def appearance_counts(current_episodes: DataFrame) -> DataFrame:
    """Per listed character id: episodes listing it, first and last air date of those episodes.

    Counted straight from the current episode rows, so every task collapses its
    links per character before the shuffle: a character listed by most episodes
    costs one row per task, and the join with the characters that follows sees
    one row per character instead of the whole bridge.
    """
    ids = checked_id_array(url_list_ids("characters", "episode characters"), "bridge_episode_character")
    links = current_episodes.select(parse_long_date(empty_to_null("air_date")).alias("air_date"),
                                    F.explode(ids).alias("character_id"))
    return links.groupBy("character_id").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.min("air_date").alias("first_air_date"),
        F.max("air_date").alias("last_air_date"),
    )


def _named(counts: DataFrame, dim_character: DataFrame) -> DataFrame:
    names = dim_character.select(F.col("id").alias("character_id"), "character_name")
    return counts.join(names, "character_id")


def character_appearances(current_episodes: DataFrame, dim_character: DataFrame) -> DataFrame:
    """Per known character: episodes it appears in, first and last air date.

    Equal to grouping the character-episode view: every bridge episode has a
    dimension row, as both come from the same current episode rows.
    """
    return _named(appearance_counts(current_episodes), dim_character).select(
        "character_id", "character_name", "episodes", "first_air_date", "last_air_date")


def top_characters_by_episodes(current_episodes: DataFrame, dim_character: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` known characters in most episodes (ties by smaller id), ranked 1..k.

    ``orderBy(...).limit(k)`` runs as a top-k in every task, merging at most k
    rows per task; the rank is numbered over those k rows only.
    """
    counts = _named(appearance_counts(current_episodes).select("character_id", "episodes"), dim_character)
    top = counts.orderBy(F.desc("episodes"), F.asc("character_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("episodes"), F.asc("character_id")))
    return top.select(rank.cast("int").alias("rank"), "character_id", "character_name", "episodes")


def status_by_dimension(dim_character: DataFrame, bridge_lc: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Residents per location dimension and character status (rows of the residency view).

    Residents are counted per (dimension, character) before the characters are
    joined, so the join sees one row per pair and a character residing in many
    places of one dimension collapses first.
    """
    dims = dim_location.select(F.col("id").alias("location_id"), F.col("dimension").alias("location_dimension"))
    per_pair = bridge_lc.join(dims, "location_id").groupBy("location_dimension", "character_id").agg(
        F.count(F.lit(1)).alias("n"))
    status = dim_character.select(F.col("id").alias("character_id"), "status")
    return per_pair.join(status, "character_id").groupBy("location_dimension", "status").agg(
        F.sum("n").cast("bigint").alias("residents"))


def gender_recode_audit(current_characters: DataFrame) -> DataFrame:
    """Every raw gender spelling among current characters and its recoded value."""
    return current_characters.groupBy("gender").agg(F.count(F.lit(1)).alias("characters")).select(
        "gender", recode("gender", GENDER_CODES, GENDER_FALLBACK).alias("recoded"), "characters")


def season_rows(current_episodes: DataFrame) -> DataFrame:
    """Per current episode with a season code: id, season, air_date and its checked character ids.

    The same cleaning and strict checks as the dimension and the bridge, taken
    from one pass over the current rows, so season reports need no join of the two.
    """
    code = clean_text("episode", "unknown")
    ids = checked_id_array(url_list_ids("characters", "episode characters"), "bridge_episode_character")
    return current_episodes.select(
        "id", season_of(code).alias("season"), parse_long_date(empty_to_null("air_date")).alias("air_date"),
        ids.alias("character_ids"),
    ).filter(F.col("season").isNotNull())


def season_cast_turnover(current_episodes: DataFrame) -> DataFrame:
    """Per season: its characters, and how many of them are new, stay on or come back, and how many have left.

    A character has one row per season at most, so even one in every episode is a few rows.
    """
    rows = season_rows(current_episodes)
    seasons = rows.select("season").distinct().withColumn("nth", F.row_number().over(Window.orderBy("season")))
    casts = rows.select("season", F.explode("character_ids").alias("character_id")).distinct().join(seasons, "season")
    before = F.col("nth") - F.lag("nth").over(Window.partitionBy("character_id").orderBy("nth"))
    counts = casts.withColumn("gap", before).groupBy("nth").agg(
        F.count("*").alias("characters"), F.count_if(F.col("gap").isNull()).alias("debuts"),
        F.count_if(F.col("gap") == 1).alias("staying"), F.count_if(F.col("gap") > 1).alias("comebacks"))
    every = seasons.join(counts, "nth", "left").fillna(0)
    left = F.lag("characters", 1, 0).over(Window.orderBy("nth")) - F.col("staying")
    return every.select("season", "characters", "debuts", "staying", "comebacks", left.alias("departures"))


def season_summary(current_episodes: DataFrame) -> DataFrame:
    """Per season: episodes, character links, distinct characters, air date range.

    Everything but the distinct characters is counted per episode, before its links are
    listed; a character listed often in a season collapses in every task.
    """
    rows = season_rows(current_episodes).select("season", "air_date", "character_ids")
    about = rows.groupBy("season").agg(
        F.count(F.lit(1)).alias("episodes"), F.coalesce(F.sum(F.size("character_ids")), F.lit(0)).alias("links"),
        F.min("air_date").alias("first_air_date"), F.max("air_date").alias("last_air_date"))
    casts = rows.select("season", F.explode("character_ids").alias("character_id")).distinct() \
        .groupBy("season").agg(F.count(F.lit(1)).alias("distinct_characters"))
    return about.join(casts, "season", "left").select(
        "season", "episodes", "links", F.coalesce("distinct_characters", F.lit(0)).alias("distinct_characters"),
        "first_air_date", "last_air_date")


def appearance_cube(appearances: DataFrame) -> DataFrame:
    """Appearances, characters and episodes of each season, gender and status, and of every subtotal.

    A column that is not part of a subtotal is NULL. The combinations of one character, or of one
    episode, are sorted side by side, and the first of them in each subtotal counts there. So
    distinct ones are added up like appearances, and no task remembers who was counted where.
    """
    by = ["season", "gender", "status"]
    rows = appearances.withColumn("season", season_of("episode")).filter(F.col("season").isNotNull())
    # Grouped so that three sort orders serve all subtotals.
    levels = [[], ["season"], ["season", "gender"], by, ["gender"], ["gender", "status"], ["status"], ["status", "season"]]
    orders = [by] * 4 + [["gender", "status", "season"]] * 2 + [["status", "season", "gender"]] * 2

    def subtotals(key: str) -> DataFrame:
        found = rows.groupBy(*by, key).agg(F.count(F.lit(1)).alias("n"))
        for i, (level, order) in enumerate(zip(levels, orders)):
            if level == by:
                first = F.lit(1)
            else:
                place = F.row_number().over(Window.partitionBy(key, *level).orderBy(*order[len(level):]))
                first = (place == 1).cast("int")
            found = found.withColumn(f"first_{i}", first)
        sums = found.groupBy(*by).agg(F.sum("n").alias("n"), *(F.sum(f"first_{i}").alias(f"first_{i}") for i in range(len(levels))))
        parts = F.array(*(F.struct(F.lit(i).alias("level"), *(F.when(F.lit(c in level), F.col(c)).alias(c) for c in by),
                                   "n", F.col(f"first_{i}").alias("distinct")) for i, level in enumerate(levels)))
        return sums.select(F.inline(parts)).groupBy("level", *by).agg(F.sum("n").alias("n"), F.sum("distinct").alias("distinct"))

    people, shows = subtotals("character_id"), subtotals("episode_id")
    same = people["level"] == shows["level"]
    for c in by:
        same = same & people[c].eqNullSafe(shows[c])
    return people.join(shows, same).select(
        *(people[c] for c in by), people["n"].alias("appearances"), people["distinct"].alias("characters"),
        shows["distinct"].alias("episodes"))


def location_population(dim_location: DataFrame, dim_character: DataFrame, bridge_lc: DataFrame) -> DataFrame:
    """Per location: listed residents, known characters among them, and the alive ones."""
    chars = dim_character.select(F.col("id").alias("character_id"), F.lit(True).alias("known"), "status")
    counted = bridge_lc.join(chars, "character_id", "left").groupBy("location_id").agg(
        F.count(F.lit(1)).alias("residents"),
        F.count_if(F.col("known").isNotNull()).alias("known_residents"),
        F.count_if(F.col("status") == F.lit("Alive")).alias("alive_residents"),
    )
    locs = dim_location.select(F.col("id").alias("location_id"), "location_name")
    out = locs.join(counted, "location_id", "left")
    return out.select(
        "location_id", "location_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("residents", "known_residents", "alive_residents")],
    )


def dangling_references(dim_character: DataFrame, bridge_ec: DataFrame, bridge_lc: DataFrame) -> DataFrame:
    """Character ids listed by a bridge with no character row, and how often each is listed.

    Bridge rows are counted per id first, so the anti-join sees one row per id.
    """
    refs = bridge_ec.select(F.lit("episode").alias("source"), "character_id").unionByName(
        bridge_lc.select(F.lit("location").alias("source"), "character_id"))
    counted = refs.groupBy("source", "character_id").agg(F.count(F.lit(1)).alias("reference_rows"))
    known = dim_character.select(F.col("id").alias("character_id"))
    return counted.join(known, "character_id", "left_anti").select("source", "character_id", "reference_rows")


def repeated_record_report(records: DataFrame, table_name: str) -> DataFrame:
    """Exact repeated rows, refetched ids and ids whose content changed, for one record table."""
    content = [c for c in records.columns if c != "fetched_at"]
    whole = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"))
    versions = records.select(*content).distinct().groupBy("id").agg(F.count(F.lit(1)).alias("v")).agg(
        F.count(F.lit(1)).alias("ids"), F.count_if(F.col("v") >= 2).alias("changed_ids"))
    return _one_row_join(whole, versions, table_name)


def _one_row_join(whole: DataFrame, versions: DataFrame, table_name: str) -> DataFrame:
    # Both sides are single-row aggregates; tag and join them on the table name.
    w = whole.withColumn("table_name", F.lit(table_name))
    v = versions.withColumn("table_name", F.lit(table_name))
    return w.join(v, "table_name").select("table_name", "total_rows", "distinct_rows", "ids", "changed_ids")


def episode_cast_changes(episode_records: DataFrame) -> DataFrame:
    """Episodes whose character list changed between fetches, with characters added and removed."""
    return list_changes(episode_records, "characters")


def location_resident_changes(location_records: DataFrame) -> DataFrame:
    """Locations whose resident list changed between fetches, with residents added and removed."""
    return list_changes(location_records, "residents")


def list_changes(records: DataFrame, list_col: str) -> DataFrame:
    """Ids whose URL list took two or more distinct values across fetches.

    Lists compare as sets of URL text. One aggregation per id keeps the earliest
    and latest list and counts distinct lists; added and removed compare the
    latest list with the earliest one.
    """
    as_set = F.array_sort(F.array_distinct(list_col))
    per_id = records.select("id", "fetched_at", as_set.alias("s")).groupBy("id").agg(
        F.countDistinct("s").alias("versions"),
        F.min(F.struct("fetched_at", "s")).getField("s").alias("first_list"),
        F.max(F.struct("fetched_at", "s")).getField("s").alias("last_list"),
    )
    return per_id.filter(F.col("versions") >= 2).select(
        "id", "versions",
        F.size(F.array_except("last_list", "first_list")).cast("bigint").alias("added"),
        F.size(F.array_except("first_list", "last_list")).cast("bigint").alias("removed"),
    )


DEFAULT_T1 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
DEFAULT_T2 = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
COMPARED_COLUMNS = ("character_name", "status", "type", "gender")


def character_changes_between(
    character_records: DataFrame, t1: dt.datetime = DEFAULT_T1, t2: dt.datetime = DEFAULT_T2
) -> DataFrame:
    """Cleaned character attributes that differ between the states known at ``t1`` and ``t2``.

    Both states come from one aggregation per id: the latest row not after each
    time is a conditional ``max`` over the same scan; only those two rows per id
    are cleaned.
    """
    ts1, ts2 = utc_instant(t1), utc_instant(t2)
    state = F.struct("fetched_at", "name", "status", "type", "gender")
    per_id = character_records.filter(F.col("fetched_at") <= ts2).groupBy("id").agg(
        F.max(F.when(F.col("fetched_at") <= ts1, state)).alias("s1"),
        F.max(state).alias("s2"),
    ).filter(F.col("s1").isNotNull())

    def cleaned(s: str) -> list[Column]:
        cols = [clean_text(F.col(f"{s}.{src}"), d) for src, _, d in CHARACTER_TEXT]
        return cols + [recode(F.col(f"{s}.gender"), GENDER_CODES, GENDER_FALLBACK)]

    diffs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), a.alias("value_t1"), b.alias("value_t2"))
        for c, a, b in zip(COMPARED_COLUMNS, cleaned("s1"), cleaned("s2"))
    ])
    return per_id.select("id", F.inline(diffs)).filter(~F.col("value_t1").eqNullSafe(F.col("value_t2")))


def approx_distinct_characters_per_season(current_episodes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct characters per season (relative std. error ``rsd``)."""
    rows = season_rows(current_episodes).select("season", F.explode_outer("character_ids").alias("character_id"))
    return rows.groupBy("season").agg(
        F.approx_count_distinct("character_id", rsd).cast("double").alias("approx_characters"))


def approx_cast_size_quantiles(current_episodes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of cast size per season, from a quantile sketch.

    Cast size is the length of the checked id list, so no bridge join is needed.
    """
    code = clean_text("episode", "unknown")
    cast = F.size(checked_id_array(url_list_ids("characters", "episode characters"), "episode cast"))
    rows = current_episodes.select(season_of(code).alias("season"), cast.alias("cast")) \
        .filter(F.col("season").isNotNull())
    q = F.percentile_approx("cast", [0.5, 0.9], accuracy)
    return rows.groupBy("season").agg(F.count(F.lit(1)).alias("episodes"), q.alias("q")).select(
        "season", "episodes", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def approx_top_characters(bridge_ec: DataFrame, share: float = 0.01) -> DataFrame:
    """Characters listed in at least ``share`` of the episodes that list anyone.

    Counts are exact (one partially aggregated group-by); the episode total is a
    scalar subquery evaluated by Spark, not collected by the caller.
    """
    n = bridge_ec.select(F.countDistinct("episode_id")).scalar()
    counts = bridge_ec.groupBy("character_id").agg(F.count(F.lit(1)).alias("approx_episodes"))
    return counts.filter(F.col("approx_episodes") >= F.lit(share) * n)


# SQL (DuckDB dialect) giving the same results for the reports, over the raw record tables.
# The tests compare each query with it.
CHARACTER_APPEARANCES_SQL = SILVER_CTE + """
, v AS (SELECT dc.id AS character_id, dc.character_name, de.air_date
        FROM dc JOIN bec ON dc.id = bec.character_id JOIN de ON bec.episode_id = de.id)
SELECT character_id, character_name, CAST(count(*) AS BIGINT) AS episodes,
       min(air_date) AS first_air_date, max(air_date) AS last_air_date
FROM v GROUP BY character_id, character_name
"""

SEASON_SUMMARY_SQL = SILVER_CTE + """
, s AS (SELECT id, substr(episode, 1, 3) AS season, air_date FROM de
        WHERE regexp_full_match(episode, 'S[0-9]{2}E[0-9]{2}')),
a AS (SELECT season, count(*) AS episodes, min(air_date) AS f, max(air_date) AS l FROM s GROUP BY season),
b AS (SELECT s.season, count(*) AS links, count(DISTINCT bec.character_id) AS dc
      FROM bec JOIN s ON bec.episode_id = s.id GROUP BY s.season)
SELECT a.season, CAST(a.episodes AS BIGINT) AS episodes, CAST(coalesce(b.links, 0) AS BIGINT) AS links,
       CAST(coalesce(b.dc, 0) AS BIGINT) AS distinct_characters, a.f AS first_air_date, a.l AS last_air_date
FROM a LEFT JOIN b ON a.season = b.season
"""

APPEARANCE_CUBE_SQL = SILVER_CTE + """
, v AS (SELECT substr(de.episode, 1, 3) AS season, dc.gender, dc.status, dc.id AS character_id, de.id AS episode_id
        FROM dc JOIN bec ON dc.id = bec.character_id JOIN de ON bec.episode_id = de.id
        WHERE regexp_full_match(de.episode, 'S[0-9]{2}E[0-9]{2}'))
SELECT season, gender, status, count(*) AS appearances, count(DISTINCT character_id) AS characters,
       count(DISTINCT episode_id) AS episodes
FROM v GROUP BY CUBE (season, gender, status)
"""

LOCATION_POPULATION_SQL = SILVER_CTE + """
SELECT dl.id AS location_id, dl.location_name,
       CAST(count(blc.character_id) AS BIGINT) AS residents,
       CAST(count(dc.id) AS BIGINT) AS known_residents,
       CAST(count(*) FILTER (WHERE dc.status = 'Alive') AS BIGINT) AS alive_residents
FROM dl LEFT JOIN blc ON blc.location_id = dl.id LEFT JOIN dc ON dc.id = blc.character_id
GROUP BY dl.id, dl.location_name
"""

DANGLING_REFERENCES_SQL = SILVER_CTE + """
SELECT source, character_id, CAST(count(*) AS BIGINT) AS reference_rows
FROM (SELECT 'episode' AS source, character_id FROM bec UNION ALL
      SELECT 'location', character_id FROM blc) r
WHERE character_id NOT IN (SELECT id FROM dc)
GROUP BY source, character_id
"""

TOP_CHARACTERS_BY_EPISODES_SQL = SILVER_CTE + """
, c AS (SELECT dc.id AS character_id, dc.character_name, count(*) AS episodes
        FROM dc JOIN bec ON dc.id = bec.character_id JOIN de ON bec.episode_id = de.id
        GROUP BY dc.id, dc.character_name)
SELECT CAST(row_number() OVER (ORDER BY episodes DESC, character_id) AS INTEGER) AS rank,
       character_id, character_name, CAST(episodes AS BIGINT) AS episodes
FROM c ORDER BY episodes DESC, character_id LIMIT 10
"""

STATUS_BY_DIMENSION_SQL = SILVER_CTE + """
SELECT dl.dimension AS location_dimension, dc.status, CAST(count(*) AS BIGINT) AS residents
FROM dc JOIN blc ON dc.id = blc.character_id JOIN dl ON blc.location_id = dl.id
GROUP BY dl.dimension, dc.status
"""

GENDER_RECODE_AUDIT_SQL = """
SELECT gender,
       CASE WHEN upper(gender) IN ('MALE', 'M') THEN 'male'
            WHEN upper(gender) IN ('FEMALE', 'F') THEN 'female' ELSE 'unkown' END AS recoded,
       CAST(count(*) AS BIGINT) AS characters
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM character_records)
WHERE rn = 1 GROUP BY gender
"""

REPEATED_RECORD_REPORT_SQL = """
WITH t AS (
  SELECT 'character_records' AS table_name,
         (SELECT count(*) FROM character_records) AS total_rows,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM character_records)) AS distinct_rows,
         (SELECT count(DISTINCT id) FROM character_records) AS ids,
         (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT id, name, status, type, gender, image
                                                FROM character_records) GROUP BY id HAVING count(*) >= 2))
           AS changed_ids
  UNION ALL
  SELECT 'episode_records',
         (SELECT count(*) FROM episode_records),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM episode_records)),
         (SELECT count(DISTINCT id) FROM episode_records),
         (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT id, name, air_date, episode, characters
                                                FROM episode_records) GROUP BY id HAVING count(*) >= 2))
  UNION ALL
  SELECT 'location_records',
         (SELECT count(*) FROM location_records),
         (SELECT count(*) FROM (SELECT DISTINCT * FROM location_records)),
         (SELECT count(DISTINCT id) FROM location_records),
         (SELECT count(*) FROM (SELECT id FROM (SELECT DISTINCT id, name, type, dimension, residents
                                                FROM location_records) GROUP BY id HAVING count(*) >= 2)))
SELECT table_name, CAST(total_rows AS BIGINT) AS total_rows, CAST(distinct_rows AS BIGINT) AS distinct_rows,
       CAST(ids AS BIGINT) AS ids, CAST(changed_ids AS BIGINT) AS changed_ids
FROM t
"""

EPISODE_CAST_CHANGES_SQL = """
WITH s AS (SELECT id, fetched_at, list_sort(list_distinct(characters)) AS s FROM episode_records),
p AS (SELECT id, count(DISTINCT s) AS versions, arg_min(s, fetched_at) AS first_list,
             arg_max(s, fetched_at) AS last_list FROM s GROUP BY id)
SELECT id, CAST(versions AS BIGINT) AS versions,
       CAST(len(list_filter(last_list, lambda x: NOT list_contains(first_list, x))) AS BIGINT) AS added,
       CAST(len(list_filter(first_list, lambda x: NOT list_contains(last_list, x))) AS BIGINT) AS removed
FROM p WHERE versions >= 2
"""

LOCATION_RESIDENT_CHANGES_SQL = """
WITH s AS (SELECT id, fetched_at, list_sort(list_distinct(residents)) AS s FROM location_records),
p AS (SELECT id, count(DISTINCT s) AS versions, arg_min(s, fetched_at) AS first_list,
             arg_max(s, fetched_at) AS last_list FROM s GROUP BY id)
SELECT id, CAST(versions AS BIGINT) AS versions,
       CAST(len(list_filter(last_list, lambda x: NOT list_contains(first_list, x))) AS BIGINT) AS added,
       CAST(len(list_filter(first_list, lambda x: NOT list_contains(last_list, x))) AS BIGINT) AS removed
FROM p WHERE versions >= 2
"""

CHARACTER_CHANGES_BETWEEN_SQL = """
WITH c AS (
  SELECT id, fetched_at,
         trim(coalesce(nullif(name, ''), 'unknown'), ' ') AS character_name,
         trim(coalesce(nullif(status, ''), 'unknown'), ' ') AS status,
         trim(coalesce(nullif(type, ''), 'unkown'), ' ') AS type,
         CASE WHEN upper(gender) IN ('MALE', 'M') THEN 'male'
              WHEN upper(gender) IN ('FEMALE', 'F') THEN 'female' ELSE 'unkown' END AS gender
  FROM character_records),
s1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) rn FROM c
                      WHERE fetched_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00') WHERE rn = 1),
s2 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) rn FROM c
                      WHERE fetched_at <= TIMESTAMPTZ '2026-06-01 00:00:00+00') WHERE rn = 1),
u AS (
  SELECT s1.id, 'character_name' AS column_name, s1.character_name AS value_t1, s2.character_name AS value_t2
  FROM s1 JOIN s2 ON s1.id = s2.id
  UNION ALL SELECT s1.id, 'status', s1.status, s2.status FROM s1 JOIN s2 ON s1.id = s2.id
  UNION ALL SELECT s1.id, 'type', s1.type, s2.type FROM s1 JOIN s2 ON s1.id = s2.id
  UNION ALL SELECT s1.id, 'gender', s1.gender, s2.gender FROM s1 JOIN s2 ON s1.id = s2.id)
SELECT * FROM u WHERE value_t1 IS DISTINCT FROM value_t2
"""

# Exact answers the sketches are checked against (DuckDB).
SEASON_CASTS_SQL = """
SELECT substr(e, 1, 3) AS season, len(characters) AS cast_size
FROM (SELECT trim(coalesce(nullif(episode, ''), 'unknown'), ' ') AS e, characters,
             row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM episode_records)
WHERE rn = 1 AND regexp_full_match(e, 'S[0-9]{2}E[0-9]{2}')
"""

CHARACTER_EPISODE_COUNTS_SQL = """
SELECT CAST(string_split(u, '/')[6] AS INTEGER) AS character_id, count(*) AS episodes
FROM (SELECT unnest(characters) AS u
      FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn FROM episode_records)
      WHERE rn = 1)
GROUP BY 1
"""

LISTING_EPISODES_SQL = """
SELECT count(*) FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC) AS rn
                      FROM episode_records) WHERE rn = 1 AND len(characters) > 0
"""
