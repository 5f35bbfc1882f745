"""One function per query: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` is the folder holding the raw tables as ``<name>.parquet``. Jobs
that keep tables write them to a fresh folder under the session's shared
``spark.checkpoint.dir`` (see ``layercake.storage``) and return what they built. Those
that take a ``root`` keep them there instead, and go on from what an earlier run left.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.errors import is_value_error
from layercake.functions import dates as dates_fn
from layercake.functions import ids as ids_fn
from layercake.functions import text as text_fn
from layercake.model import (
    BRONZE_LIMITS,
    CHARACTER_TEXT,
    ENTITIES,
    GENDER_CODES,
    GENDER_FALLBACK,
    RECORD_TABLES,
)
from layercake.operators import (
    asof, bridges, chains, crawl, current, dimensions, feed, feeds, history, pages, quality, repair, reports, separation,
    similar_names, views)
from layercake.parallel import run_concurrently
from layercake.plans import incremental, medallion
from layercake.plans.buckets import CharacterBuckets
from layercake.plans.lasting import LastingWarehouse, backfill
from layercake.sources import csv as csv_io
from layercake.sources import landing
from layercake.sources.records import read_records, read_responses
from layercake.storage import Warehouse, new_run_root
from layercake.streaming import jobs as streaming_jobs

# Columns each silver step needs from the raw records; the scan reads only these.
_CHARACTER_COLS = ["id", "name", "status", "type", "gender", "fetched_at"]
_EPISODE_DIM_COLS = ["id", "name", "air_date", "episode", "fetched_at"]
_LOCATION_DIM_COLS = ["id", "name", "type", "dimension", "fetched_at"]
_SEASON_COLS = ["id", "episode", "air_date", "characters", "fetched_at"]
_LINK_COLS = ["id", "air_date", "characters", "fetched_at"]


def _current(spark: SparkSession, source_dir: str, entity: str, cols: list[str]) -> DataFrame:
    return current.current_rows(read_records(spark, source_dir, entity).select(*cols))


class Silver:
    """Lazily planned silver tables of one source folder, straight from the raw records.

    Each method returns a new plan over the records, reading only the columns it
    needs; nothing is written. The refresh plans write and gate these instead.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark, self.source_dir = spark, source_dir

    def current(self, entity: str, cols: list[str]) -> DataFrame:
        return _current(self.spark, self.source_dir, entity, cols)

    def dim_character(self) -> DataFrame:
        return dimensions.dim_character(self.current("character", _CHARACTER_COLS))

    def dim_episode(self) -> DataFrame:
        return dimensions.dim_episode(self.current("episode", _EPISODE_DIM_COLS))

    def dim_location(self) -> DataFrame:
        return dimensions.dim_location(self.current("location", _LOCATION_DIM_COLS))

    def bridge_episode_character(self) -> DataFrame:
        return bridges.bridge_episode_character(self.current("episode", ["id", "characters", "fetched_at"]))

    def bridge_location_character(self) -> DataFrame:
        return bridges.bridge_location_character(self.current("location", ["id", "residents", "fetched_at"]))


# --- current rows, bronze and silver ---------------------------------------------------------

def current_characters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current record of each character (latest fetch), all columns as fetched."""
    return current.current_characters(read_records(spark, source_dir, "character"))


def dim_character(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver character dimension: typed id, defaulted and trimmed text, gender recoded to three values."""
    return Silver(spark, source_dir).dim_character()


def dim_episode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver episode dimension: typed id, defaulted names and codes, air date parsed strictly."""
    return Silver(spark, source_dir).dim_episode()


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver location dimension: typed id, trimmed name, defaulted type and dimension."""
    return Silver(spark, source_dir).dim_location()


def bridge_episode_character(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver bridge: one (episode_id, character_id) row per character listed by a current episode."""
    return Silver(spark, source_dir).bridge_episode_character()


def bridge_location_character(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver bridge: one (location_id, character_id) row per resident listed by a current location."""
    return Silver(spark, source_dir).bridge_location_character()


# --- gold views ------------------------------------------------------------------------------

def character_episode_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold view: every appearance of a known character in a known episode, with both sets of attributes."""
    s = Silver(spark, source_dir)
    return views.character_episode_view(s.dim_character(), s.bridge_episode_character(), s.dim_episode())


def character_location_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold view: every resident known character at its known location (joined by the character's id)."""
    s = Silver(spark, source_dir)
    return views.character_location_view(s.dim_character(), s.bridge_location_character(), s.dim_location())


def character_location_view_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold residency view as first defined: the character whose id equals the location id."""
    s = Silver(spark, source_dir)
    return views.character_location_view_as_written(
        s.dim_character(), s.bridge_location_character(), s.dim_location())


def character_episode_location_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold view: per character, each episode it appears in paired with each location it resides at."""
    s = Silver(spark, source_dir)
    return views.character_episode_location_view(
        s.dim_character(), s.bridge_episode_character(), s.dim_episode(),
        s.bridge_location_character(), s.dim_location())


# --- quality checks --------------------------------------------------------------------------

def quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The id gate over each raw record table as it is."""
    gates = [quality.gate_report(read_records(spark, source_dir, e).select("id"), RECORD_TABLES[e])
             for e in ENTITIES]
    return gates[0].unionByName(gates[1]).unionByName(gates[2])


def varchar_length_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current character and episode records against the bronze text limits."""
    ch = _current(spark, source_dir, "character", ["id", "name", "gender", "image", "fetched_at"])
    ep = _current(spark, source_dir, "episode", ["id", "name", "air_date", "episode", "fetched_at"])
    return quality.length_report(ch, RECORD_TABLES["character"], BRONZE_LIMITS["character"]).unionByName(
        quality.length_report(ep, RECORD_TABLES["episode"], BRONZE_LIMITS["episode"]))


# --- reports ---------------------------------------------------------------------------------

def character_appearances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per character: episodes it appears in, first and last air date."""
    s = Silver(spark, source_dir)
    return reports.character_appearances(_current(spark, source_dir, "episode", _LINK_COLS), s.dim_character())


def season_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season: episodes, character links, distinct characters and the air-date range."""
    return reports.season_summary(_current(spark, source_dir, "episode", _SEASON_COLS))


def season_cast_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season: characters that are new, stay on, come back or have left since the season before."""
    return reports.season_cast_turnover(_current(spark, source_dir, "episode", _SEASON_COLS))


def location_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per location: listed residents, those that are known characters, and the alive ones."""
    s = Silver(spark, source_dir)
    return reports.location_population(s.dim_location(), s.dim_character(), s.bridge_location_character())


def dangling_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Character ids listed by episodes or locations that have no character record, with reference counts."""
    s = Silver(spark, source_dir)
    return reports.dangling_references(s.dim_character(), s.bridge_episode_character(),
                                       s.bridge_location_character())


def top_characters_by_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten characters appearing in the most episodes, ranked."""
    s = Silver(spark, source_dir)
    return reports.top_characters_by_episodes(_current(spark, source_dir, "episode", _LINK_COLS),
                                              s.dim_character())


def status_by_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Residents per location dimension and character status, from the residency view."""
    s = Silver(spark, source_dir)
    return reports.status_by_dimension(s.dim_character(), s.bridge_location_character(), s.dim_location())


def gender_recode_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw gender spelling among current characters and what the recode maps it to."""
    return reports.gender_recode_audit(_current(spark, source_dir, "character", ["id", "gender", "fetched_at"]))


def repeated_record_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per record table: exact repeated rows, refetched ids and ids whose content changed."""
    parts = [reports.repeated_record_report(read_records(spark, source_dir, e), RECORD_TABLES[e])
             for e in ENTITIES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def episode_cast_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Episodes whose character list changed between fetches, with characters added and removed."""
    return reports.episode_cast_changes(read_records(spark, source_dir, "episode"))


def location_resident_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Locations whose resident list changed between fetches, with residents added and removed."""
    return reports.location_resident_changes(read_records(spark, source_dir, "location"))


def character_changes_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned character attributes that differ between the states known at two times."""
    return reports.character_changes_between(read_records(spark, source_dir, "character"))


def degrees_of_separation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listed character, the steps through shared episodes that link it to character 1."""
    return separation.degrees_of_separation(Silver(spark, source_dir).bridge_episode_character())


def silver_change_feed(spark: SparkSession, source_dir: str, t1: dt.datetime = reports.DEFAULT_T1,
                       t2: dt.datetime = reports.DEFAULT_T2) -> DataFrame:
    """Every row inserted, updated or deleted in the five silver tables between two points in time."""
    wh = Warehouse.for_run(spark, "silver_change_feed")

    def changed(entity: str) -> DataFrame:
        columns = [c for c in _RAW_COLS[entity] if c != "image"]
        records = read_records(spark, source_dir, entity).select(*columns)
        return wh.write(feed.changed_records(records, t1, t2), "changes", entity)

    character, episode, location = run_concurrently(changed, list(ENTITIES))
    return feed.dimension_changes(character, dimensions.dim_character, "dim_character") \
        .unionByName(feed.dimension_changes(episode, dimensions.dim_episode, "dim_episode")) \
        .unionByName(feed.dimension_changes(location, dimensions.dim_location, "dim_location")) \
        .unionByName(feed.bridge_changes(episode, bridges.bridge_episode_character, "episode_id",
                                         "bridge_episode_character")) \
        .unionByName(feed.bridge_changes(location, bridges.bridge_location_character, "location_id",
                                         "bridge_location_character"))


def approx_distinct_characters_per_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct characters per season."""
    return reports.approx_distinct_characters_per_season(_current(spark, source_dir, "episode", _SEASON_COLS))


def approx_cast_size_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median and 90th percentile of cast size per season, from a quantile sketch."""
    return reports.approx_cast_size_quantiles(
        _current(spark, source_dir, "episode", ["id", "episode", "characters", "fetched_at"]))


def approx_top_characters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Characters listed in at least one percent of the episodes that list anyone."""
    return reports.approx_top_characters(Silver(spark, source_dir).bridge_episode_character())


# --- landing: API pages ----------------------------------------------------------------------

def _landed_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landing area's pages: per slot the first usable response."""
    return landing.first_usable_per_slot(read_responses(spark, source_dir))


def _scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return landing.json_envelope_scan(_landed_pages(spark, source_dir))


def response_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetch outcomes per endpoint and HTTP status, with usable responses and time range."""
    return pages.response_status_summary(read_responses(spark, source_dir))


def landing_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per endpoint: slots, usable slots, last fetch, newest usable page and slots due for a refetch."""
    return pages.landing_freshness(read_responses(spark, source_dir))


def repeated_landing_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages fetched more than once and whether their bodies changed."""
    return pages.repeated_landing_report(read_responses(spark, source_dir))


def landing_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status of every landing slot (missing, corrupt, empty, ready) if each 200 response overwrote it."""
    return landing.landing_audit(read_responses(spark, source_dir))


def raw_landing_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the latest valid page of every slot as one-line JSON, partitioned by endpoint."""
    path = f"{new_run_root(spark, 'raw_landing_sink')}/landing"
    landing.write_landing(landing.landing_sink_rows(read_responses(spark, source_dir)), path)
    return landing.read_landing(spark, path).select(
        "endpoint", "request_url", "response_id", "fetched_at", "document")


def landing_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Fill the landing area from the recorded fetch attempts; return the landed pages."""
    area = landing.LandingArea(spark, f"{root or new_run_root(spark, 'landing_refresh')}/landing")
    return area.refresh(read_responses(spark, source_dir))


def json_envelope_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per results element of the landed pages, as compact JSON text."""
    return _scan(spark, source_dir)


def flatten_character(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed character records projected to the six kept fields."""
    return pages.flatten(_scan(spark, source_dir), "character")


def flatten_episode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed episode records with their character URLs turned into id texts."""
    return pages.flatten(_scan(spark, source_dir), "episode")


def flatten_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed location records with their resident URLs turned into id texts."""
    return pages.flatten(_scan(spark, source_dir), "location")


def required_fields_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per endpoint and required field: landed records lacking it, and all records."""
    return pages.required_fields_check(_scan(spark, source_dir))


def landing_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-level fields seen in landed records per endpoint, and whether each is kept."""
    return pages.landing_schema_drift(_scan(spark, source_dir))


def bridge_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Episode-character pairs in landed pages that would break the bridge key."""
    return pages.bridge_key_check(flatten_episode(spark, source_dir))


def episode_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write landed episode records tagged with their first failing check (NULL when they pass);
    return the quarantined ones. The passing ones are the untagged rows of the same table."""
    wh = Warehouse.for_run(spark, "episode_quarantine")
    tagged = wh.write(pages.tag_episodes(flatten_episode(spark, source_dir)), "landing", "episode_records_checked")
    quarantined, _passed = pages.split_tagged(tagged, ["response_id", "position", "id"])
    return quarantined


def character_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write landed character records tagged with their first failing check (NULL when they pass);
    return the quarantined ones. The passing ones are the untagged rows of the same table."""
    wh = Warehouse.for_run(spark, "character_quarantine")
    tagged = wh.write(pages.tag_characters(_scan(spark, source_dir)), "landing", "character_records_checked")
    quarantined, _passed = pages.split_tagged(tagged, ["response_id", "position"])
    return quarantined


def landing_to_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check landed records per endpoint and replace the bronze table of each loaded endpoint."""
    wh = Warehouse.for_run(spark, "landing_to_bronze")
    scan = wh.write(_scan(spark, source_dir), "landing", "records")
    status = wh.write(pages.landing_load_status(scan), "landing", "load_status")
    loaded = {r.endpoint for r in status.filter(F.col("status") == "loaded").select("endpoint").collect()}
    for entity in ENTITIES:
        if entity in loaded:
            wh.write(pages.bronze_from_pages(pages.flatten(scan, entity), entity), "bronze", entity)
    return status


def crawl_frontier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages still to be fetched: requested without success, or linked to and never requested."""
    return chains.crawl_frontier(read_responses(spark, source_dir), _landed_pages(spark, source_dir))


def quarantine_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recover quarantined character and episode records from other fetches of the same page.

    Good copies are written as repaired records in bronze form, the others as the rest of
    the quarantine. Returns every quarantined record with the response that repairs it.
    """
    wh = Warehouse.for_run(spark, "quarantine_repair")
    responses, landed = read_responses(spark, source_dir), wh.write(_landed_pages(spark, source_dir), "landing", "pages")

    def run(entity: str) -> DataFrame:
        found = wh.write(repair.repair(responses, landed, entity), "landing", f"{entity}_quarantine")
        repaired = found.filter(F.col("copy").isNotNull()).select("copy.*")
        wh.write(pages.bronze_from_pages(repaired, entity), "bronze", f"{entity}_repaired")
        wh.write(found.filter(F.col("copy").isNull()).drop("copy"), "landing", f"{entity}_unrepaired")
        return found.select("endpoint", "response_id", "position", "reason",
                            F.col("copy.response_id").alias("repaired_from"))

    characters, episodes = run_concurrently(run, ["character", "episode"])
    return characters.unionByName(episodes)


def page_chain_walk(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each crawl chain reaches when following next-page links through landed pages."""
    return chains.page_chain_walk(_landed_pages(spark, source_dir))


# --- bronze and CSV exchange -----------------------------------------------------------------

_RAW_COLS = {
    "character": ["id", "name", "status", "type", "gender", "image", "fetched_at"],
    "episode": ["id", "name", "air_date", "episode", "characters", "fetched_at"],
    "location": ["id", "name", "type", "dimension", "residents", "fetched_at"],
}
_BRONZE = {"character": dimensions.bronze_character, "episode": dimensions.bronze_episode,
           "location": dimensions.bronze_location}


def direct_bronze(spark: SparkSession, source_dir: str, entity: str) -> DataFrame:
    """Bronze rows of ``entity`` straight from its current records."""
    return _BRONZE[entity](_current(spark, source_dir, entity, _RAW_COLS[entity]))


def bronze_character(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the bronze character table (length limits enforced while writing); return it."""
    wh = Warehouse.for_run(spark, "bronze_character")
    return wh.write(direct_bronze(spark, source_dir, "character"), "bronze", "character")


def bronze_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the bronze location table; return it."""
    wh = Warehouse.for_run(spark, "bronze_location")
    return wh.write(direct_bronze(spark, source_dir, "location"), "bronze", "location")


def export_csv(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Write one CSV dataset per endpoint under ``root``; return (endpoint, id, line) rows."""
    def export(entity: str) -> DataFrame:
        rows = csv_io.export_rows(_current(spark, source_dir, entity, _RAW_COLS[entity]), entity)
        csv_io.write_csv(rows, f"{root}/{entity}")
        written = csv_io.read_csv_text(spark, f"{root}/{entity}", entity)
        return written.select(F.lit(entity).alias("endpoint"), F.col("id").cast("bigint").alias("id"),
                              csv_io.csv_line(list(csv_io.CSV_COLUMNS[entity])).alias("line"))

    lines = run_concurrently(export, list(ENTITIES))
    return lines[0].unionByName(lines[1]).unionByName(lines[2])


def csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the current records as one CSV dataset per endpoint; one row per exported line."""
    return export_csv(spark, source_dir, f"{new_run_root(spark, 'csv_export')}/csv")


def load_bronze_csv(spark: SparkSession, csv_root: str, wh: Warehouse) -> dict[str, DataFrame | Exception]:
    """Load each exported dataset into its bronze table; a table failing its limits is reported."""
    def load(entity: str) -> DataFrame | Exception:
        try:
            loaded = csv_io.bronze_from_csv(csv_io.read_csv(spark, f"{csv_root}/{entity}", entity), entity)
            return wh.write(loaded, "bronze", entity)
        except Exception as exc:  # a table with an unfit value is reported, the others still load
            if not is_value_error(exc):
                raise
            return exc

    return dict(zip(ENTITIES, run_concurrently(load, list(ENTITIES))))


def bronze_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the records as CSV, load the three bronze tables from it; return bronze episodes."""
    root = new_run_root(spark, "bronze_load")
    export_csv(spark, source_dir, f"{root}/csv")
    loaded = load_bronze_csv(spark, f"{root}/csv", Warehouse(root))
    if isinstance(loaded["episode"], Exception):
        raise loaded["episode"]
    return loaded["episode"]


def csv_roundtrip_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare bronze loaded through the CSV export with bronze loaded directly, per entity."""
    root = new_run_root(spark, "csv_roundtrip_check")
    export_csv(spark, source_dir, f"{root}/csv")
    loaded = load_bronze_csv(spark, f"{root}/csv", Warehouse(root))
    parts = []
    for entity in ENTITIES:
        via_csv = loaded[entity]
        if isinstance(via_csv, Exception):
            raise via_csv
        parts.append(quality.multiset_difference(via_csv, direct_bronze(spark, source_dir, entity), entity))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --- refresh plans ---------------------------------------------------------------------------

def _all_records(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {e: read_records(spark, source_dir, e) for e in ENTITIES}


def medallion_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild bronze, silver and gold; return the per-table status.

    In a lasting warehouse at ``root``, a table that fails keeps what it held before.
    """
    if root:
        lasting = LastingWarehouse(spark, root)
        status = lasting.refresh(_all_records(spark, source_dir)).publish_views()
        lasting.open()
        return status
    wh = Warehouse.for_run(spark, "medallion_refresh")
    return medallion.MedallionRefresh(spark, _all_records(spark, source_dir), wh).run()


def warehouse_backfill(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Replay the refresh month by month into one lasting warehouse; what each table holds at the end."""
    return backfill(spark, _all_records(spark, source_dir), root or new_run_root(spark, "warehouse_backfill"))


def character_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Character chain: gated bronze, then the gated silver dimension, which is returned."""
    wh = Warehouse.for_run(spark, "character_refresh")
    return medallion.entity_refresh(spark, read_records(spark, source_dir, "character"), "character", wh)


def episode_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Episode chain: gated bronze, the silver dimension (returned) and the episode-character bridge."""
    wh = Warehouse.for_run(spark, "episode_refresh")
    return medallion.entity_refresh(spark, read_records(spark, source_dir, "episode"), "episode", wh)


def location_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location chain: gated bronze, the silver dimension (returned) and the location-character bridge."""
    wh = Warehouse.for_run(spark, "location_refresh")
    return medallion.entity_refresh(spark, read_records(spark, source_dir, "location"), "location", wh)


def gold_views_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish each gold view whose silver inputs passed their checks; status per view."""
    wh = Warehouse.for_run(spark, "gold_views_publish")
    return medallion.gold_views_publish(medallion.MedallionRefresh(spark, _all_records(spark, source_dir), wh))


# --- incremental merges ----------------------------------------------------------------------

def _upsert(spark: SparkSession, source_dir: str, entity: str, root: str | None) -> DataFrame:
    root = root or new_run_root(spark, f"dim_{entity}_upsert")
    return incremental.upsert_dimension(spark, read_records(spark, source_dir, entity), entity, root)


def dim_character_upsert(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge daily batches of character records into the dimension, newest fetch winning."""
    return _upsert(spark, source_dir, "character", root)


def dim_episode_upsert(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge daily batches of episode records into the dimension and bridge, newest fetch winning."""
    return _upsert(spark, source_dir, "episode", root)


def dim_location_upsert(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge daily batches of location records into the dimension and bridge, newest fetch winning."""
    return _upsert(spark, source_dir, "location", root)


def medallion_incremental(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Merge pending daily batches of all three entities, gate every table, publish the views."""
    root = root or new_run_root(spark, "medallion_incremental")
    return incremental.medallion_incremental(spark, _all_records(spark, source_dir), root)


# --- streaming -------------------------------------------------------------------------------

def character_current_stream(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream character records into a table of each character's newest record."""
    return streaming_jobs.CharacterCurrentStream(spark, root or new_run_root(spark, "character_current_stream")) \
        .run(source_dir)


def episode_links_stream(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream episode records and keep the bridge of each episode's newest character list."""
    return streaming_jobs.EpisodeLinksStream(spark, root or new_run_root(spark, "episode_links_stream")).run(source_dir)


def landing_refresh_stream(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Stream responses and keep the first usable page of each slot."""
    return streaming_jobs.LandingRefreshStream(spark, root or new_run_root(spark, "landing_refresh_stream")) \
        .run(source_dir)


def fetch_outcome_windows(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Hourly fetch outcomes per endpoint from the response stream, however late a response arrives."""
    return streaming_jobs.FetchOutcomeWindows(spark, root or new_run_root(spark, "fetch_outcome_windows")).run(source_dir)


# --- history ---------------------------------------------------------------------------------

def character_attribute_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the type-2 character history (all cleaned attributes) from all fetches; return it."""
    wh = Warehouse.for_run(spark, "character_attribute_history")
    return wh.write(history.attribute_history(read_records(spark, source_dir, "character")), "silver",
                    "character_attribute_history")


def character_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the status history table from all fetches; return it."""
    wh = Warehouse.for_run(spark, "character_status_history")
    return wh.write(history.status_history(read_records(spark, source_dir, "character")), "silver",
                    "character_status_history")


def character_location_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which character lived where with which status, and from when to when."""
    return history.residence_history(read_records(spark, source_dir, "character"), read_records(spark, source_dir, "location"))


def record_history_compaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write a copy of each record table with one row per version of a record; return the versions of all."""
    wh = Warehouse.for_run(spark, "record_history_compaction")
    compacted = [wh.write(history.compact(read_records(spark, source_dir, e)), "compacted", RECORD_TABLES[e])
                 .select(F.lit(RECORD_TABLES[e]).alias("table_name"), "id", "first_fetched_at", "last_fetched_at", "fetches")
                 for e in ENTITIES]
    return compacted[0].unionByName(compacted[1]).unionByName(compacted[2])


def merged_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write one current table per entity from its record table and the API pages; return where each record is from."""
    wh = Warehouse.for_run(spark, "merged_feeds")
    responses = read_responses(spark, source_dir)
    merged = [wh.write(feeds.merge_feeds(read_records(spark, source_dir, e), feeds.page_records(responses, e), e), "merged", e)
              .select(F.lit(e).alias("entity"), "id", "source", "fetched_at", "name", "in_both") for e in ENTITIES]
    return merged[0].unionByName(merged[1]).unionByName(merged[2])


def episode_cast_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each character that an episode record lists, with the status it had when that record was fetched."""
    records = read_records(spark, source_dir, "episode").groupBy("id", "fetched_at").agg(F.first("characters").alias("characters"))
    cast = F.transform(bridges.url_list_ids("characters", "episode characters"), lambda c: ids_fn.strict_int(c, "episode character id"))
    listed = records.select(ids_fn.strict_int("id", "episode id").alias("episode_id"), "fetched_at",
                            F.explode(F.array_distinct(cast)).alias("character_id"))
    fetched = read_records(spark, source_dir, "character").select(
        ids_fn.strict_int("id", "character id").alias("character_id"), "fetched_at", text_fn.clean_text("status", "unknown").alias("status"))
    return asof.latest_before(listed, fetched, "character_id").select(
        "episode_id", "fetched_at", "character_id", F.col("fact.fetched_at").alias("status_fetched_at"), "fact.status")


# --- the crawl over time ------------------------------------------------------------------------

def crawl_sessions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Crawl sessions per endpoint from the response stream, and when the session before ended."""
    return streaming_jobs.CrawlSessions(spark, root or new_run_root(spark, "crawl_sessions")).run(source_dir)


def crawl_coverage(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Day by day, how many distinct ids the crawl has reached: that day, in four weeks and in all.

    The ids of each day are kept at ``root``. A later call reads only the records of days whose
    number of rows has changed.
    """
    root = root or new_run_root(spark, "crawl_coverage")
    return _per_table(lambda e: crawl.coverage(crawl.kept_ids_per_day(
        read_records(spark, source_dir, e), f"{root}/{e}")))


def record_quality_alarms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily size and missing values of each record table, with an alarm for those far from what was usual."""
    return _per_table(lambda e: crawl.jumps(crawl.daily_figures(read_records(spark, source_dir, e), list(pages.TEXT_FIELDS[e]))))


def _per_table(of_entity: Callable[[str], DataFrame]) -> DataFrame:
    parts = run_concurrently(of_entity, list(ENTITIES))
    return _union([df.select(F.lit(RECORD_TABLES[e]).alias("table_name"), "*") for e, df in zip(ENTITIES, parts)])


def probable_duplicate_characters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Characters probably recorded under two ids: names that are equal or one typing error apart."""
    return similar_names.probable_duplicates(_current(spark, source_dir, "character", ["id", "name", "fetched_at"]))


def episode_documents(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Every episode as one document with its cast, written as JSON lines; return the documents."""
    s = Silver(spark, source_dir)
    documents = views.episode_documents(s.dim_episode(), s.bridge_episode_character(), s.dim_character())
    path = f"{root or new_run_root(spark, 'episode_documents')}/episodes"
    documents.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(documents.schema).json(path)


def appearance_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Appearances, characters and episodes by season, gender and status, with every subtotal."""
    return reports.appearance_cube(character_episode_view(spark, source_dir))


# --- the gate's checks one by one, and primary keys -------------------------------------------

def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _count_per_table(spark: SparkSession, source_dir: str, name: str, rows: Callable[[DataFrame], DataFrame]) -> DataFrame:
    return _union([rows(read_records(spark, source_dir, e)).agg(F.count(F.lit(1)).alias(name)).select(
        F.lit(RECORD_TABLES[e]).alias("table_name"), name) for e in ENTITIES])


def qc_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per raw record table; a table passes when it has any."""
    return _count_per_table(spark, source_dir, "row_count", lambda t: t).withColumn("passed", F.col("row_count") > 0)


def qc_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Id values seen more than once per raw record table (NULL ids are one group)."""
    return quality_gate(spark, source_dir).select("table_name", "duplicate_keys", (F.col("duplicate_keys") == 0).alias("passed"))


def qc_null_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with a NULL id per raw record table; the scan skips files and row groups without any."""
    return _count_per_table(spark, source_dir, "null_keys", lambda t: t.filter(F.col("id").isNull())) \
        .withColumn("passed", F.col("null_keys") == 0)


def primary_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key groups that break the primary key of each silver table (repeated or NULL)."""
    def ids(entity: str) -> DataFrame:
        rows = _current(spark, source_dir, entity, ["id", "fetched_at"])
        return rows.select(ids_fn.strict_int("id", f"dim_{entity}.id").alias("id"))

    def links(entity: str, urls: str, key: str) -> DataFrame:
        rows = _current(spark, source_dir, entity, ["id", urls, "fetched_at"])
        return bridges.listed_links(rows, "id", bridges.url_list_ids(urls, f"{entity} {urls}"), key)

    return _union([
        *(quality.key_report(ids(e), f"dim_{e}", ["id"]) for e in ENTITIES),
        quality.key_report(links("episode", "characters", "episode_id"), "bridge_episode_character", ["episode_id", "character_id"]),
        quality.key_report(links("location", "residents", "location_id"), "bridge_location_character", ["location_id", "character_id"])])


# --- CSV hop from landed pages, table refresh and view publishing -----------------------------

def csv_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten landed page records that pass their checks into one CSV dataset per endpoint."""
    root = new_run_root(spark, "csv_sink")
    return write_page_csv(spark, source_dir, f"{root}/csv")


def write_page_csv(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Write landed page records that pass their checks as CSV under ``root``; return the lines."""
    scan = _scan(spark, source_dir)

    def export(entity: str) -> DataFrame:
        csv_io.write_csv(pages.page_csv_rows(scan, entity), f"{root}/{entity}")
        written = csv_io.read_csv_text(spark, f"{root}/{entity}", entity)
        return written.select(F.lit(entity).alias("endpoint"), "id",
                              csv_io.csv_line(list(csv_io.CSV_COLUMNS[entity])).alias("line"))

    out = run_concurrently(export, list(ENTITIES))
    return out[0].unionByName(out[1]).unionByName(out[2])


def bronze_csv_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the page CSV datasets into the bronze tables; one status row per table."""
    root = new_run_root(spark, "bronze_csv_load")
    write_page_csv(spark, source_dir, f"{root}/csv")
    loaded = load_bronze_csv(spark, f"{root}/csv", Warehouse(root))
    rows = [(e, None if isinstance(t, Exception) else t.count(),
             "failed" if isinstance(t, Exception) else "loaded") for e, t in loaded.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, status string")


def table_full_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Replace the three bronze tables and five silver tables of the warehouse at ``root``; status per table.

    A table that fails its checks keeps what it held before, and any later session can open all of them.
    """
    lasting = LastingWarehouse(spark, root or new_run_root(spark, "table_full_refresh"))
    run = lasting.refresh(_all_records(spark, source_dir))
    lasting.open()
    return run.status()


def view_publish(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Replace the gold views over the silver tables kept at ``root``; status per view.

    The tables are built from the records first if there are none yet.
    """
    lasting = LastingWarehouse(spark, root or new_run_root(spark, "view_publish"))
    if lasting.log().isEmpty():
        lasting.refresh(_all_records(spark, source_dir))
    return lasting.publish_views()


def appearances_by_bucket(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Lay the silver tables out by character id in the session's catalog; the appearances view over them."""
    s = Silver(spark, source_dir)
    tables = CharacterBuckets(spark, root or new_run_root(spark, "appearances_by_bucket"))
    tables.save({"dim_character": s.dim_character(), "bridge_episode_character": s.bridge_episode_character(),
                 "bridge_location_character": s.bridge_location_character()})
    found = tables.open()
    return views.character_episode_view(found["dim_character"], found["bridge_episode_character"], s.dim_episode())


# --- the scalar rules applied to the tables ---------------------------------------------------

def _lists(spark: SparkSession, source_dir: str) -> DataFrame:
    ep = _current(spark, source_dir, "episode", ["id", "characters", "fetched_at"])
    lo = _current(spark, source_dir, "location", ["id", "residents", "fetched_at"])
    return ep.select(F.lit("episode").alias("source"), "id", F.col("characters").alias("urls")).unionByName(
        lo.select(F.lit("location").alias("source"), "id", F.col("residents").alias("urls")))


def url_segment_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every character URL listed by a current episode or location, with its id segment."""
    rows = _lists(spark, source_dir).select("source", "id", F.posexplode("urls").alias("position", "url"))
    return rows.select("source", "id", "position", "url",
                       ids_fn.strict_url_segment(F.col("url"), "character URL").alias("character_id"))


def id_list_encode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current episode's and location's id list written as list text."""
    return _lists(spark, source_dir).select("source", "id", ids_fn.id_list_encode(ids_fn.url_ids("urls"))
                                            .alias("char_ids"))


def id_list_strip(spark: SparkSession, source_dir: str) -> DataFrame:
    """The list text with brackets and quotes deleted."""
    return id_list_encode(spark, source_dir).select("source", "id", ids_fn.id_list_strip("char_ids")
                                                    .alias("stripped"))


def id_list_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stripped list text split on commas (empty text gives an empty array)."""
    return id_list_strip(spark, source_dir).select("source", "id", ids_fn.id_list_split("stripped").alias("ids"))


def strict_int_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record id of the three tables as a 32-bit integer (a value that does not fit fails)."""
    parts = [read_records(spark, source_dir, e).select(F.lit(RECORD_TABLES[e]).alias("table_name"), "id",
                                                       ids_fn.strict_int("id", e).alias("id_int"))
             for e in ENTITIES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _character_text(spark: SparkSession, source_dir: str) -> DataFrame:
    return _current(spark, source_dir, "character", ["id", "name", "status", "type", "gender", "fetched_at"])


def empty_to_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current character text with '' read as NULL."""
    cur = _character_text(spark, source_dir)
    return cur.select("id", *[text_fn.empty_to_null(c).alias(c) for c in ("name", "status", "type", "gender")])


def null_default(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current character text with each column's default in place of NULL or ''."""
    cur = _character_text(spark, source_dir)
    return cur.select("id", *[text_fn.null_default(text_fn.empty_to_null(src), d).alias(out)
                              for src, out, d in CHARACTER_TEXT])


def trim_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Defaulted current character text with outer spaces stripped (tabs kept)."""
    return null_default(spark, source_dir).select(
        "id", *[text_fn.trim_spaces(out).alias(out) for _, out, _ in CHARACTER_TEXT])


def category_recode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current character's raw gender and its three-valued recode."""
    cur = _character_text(spark, source_dir)
    return cur.select("id", "gender", text_fn.recode("gender", GENDER_CODES, GENDER_FALLBACK).alias("recoded"))


def parse_long_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every episode record's air date text and the date it parses to (unreadable text fails)."""
    eps = read_records(spark, source_dir, "episode")
    return eps.select("id", "fetched_at", "air_date",
                      dates_fn.parse_long_date(text_fn.empty_to_null("air_date")).alias("parsed"))
