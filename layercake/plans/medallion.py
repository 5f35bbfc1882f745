"""The full refresh: raw records -> gated bronze -> gated silver -> gold views.

Each table is written to the warehouse and read back, so the next layer starts
from stored files (lineage is cut at every layer and a lost executor recomputes
at most one layer). Rows, NULL ids and over-long values are counted while a table is
written, so only its ids are read again, for repeats; a failed check marks it 'failed' and every table that needs it 'withheld',
while independent chains go on: bad locations still let the character-episode
view publish.

Checks per table:

- bronze: the id gate (non-empty, no repeated ids, no NULL ids) and the bronze
  VARCHAR limits, enforced while writing;
- silver dimensions: the id gate and the silver VARCHAR limits;
- bridges: a unique, non-NULL key pair. The bronze gate has proved entity ids
  unique and the bridge generator fails on a list naming a character twice or
  a non-integer id, so the key needs no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from layercake.errors import is_value_error
from layercake.model import ENTITIES, SILVER_LIMITS
from layercake.operators import bridges, dimensions, quality, views
from layercake.operators.current import current_rows
from layercake.parallel import run_concurrently
from layercake.storage import Warehouse

PUBLISHED, FAILED, WITHHELD = "published", "failed", "withheld"
STATUS_SCHEMA = "layer string, table_name string, row_count bigint, status string"

RAW_COLUMNS = {
    "character": ["id", "name", "status", "type", "gender", "image", "fetched_at"],
    "episode": ["id", "name", "air_date", "episode", "characters", "fetched_at"],
    "location": ["id", "name", "type", "dimension", "residents", "fetched_at"],
}
BRONZE = {"character": dimensions.bronze_character, "episode": dimensions.bronze_episode,
          "location": dimensions.bronze_location}
DIMENSION = {"character": dimensions.dim_character, "episode": dimensions.dim_episode,
             "location": dimensions.dim_location}
BRIDGE = {"episode": ("bridge_episode_character", "episode_id"),
          "location": ("bridge_location_character", "location_id")}
VIEW_INPUTS = {
    "character_episode_view": ("dim_character", "bridge_episode_character", "dim_episode"),
    "character_location_view": ("dim_character", "bridge_location_character", "dim_location"),
    "character_episode_location_view": ("dim_character", "bridge_episode_character", "dim_episode",
                                        "bridge_location_character", "dim_location"),
}


@dataclass
class TableResult:
    layer: str
    table_name: str
    status: str
    row_count: int | None = None
    df: DataFrame | None = None
    reason: str | None = None

    @property
    def ok(self) -> bool:
        return self.status == PUBLISHED


class GateFailed(ValueError):
    pass


def _check(report: DataFrame) -> tuple[str | None, int | None]:
    """(the first failing gate or length row as text or None, the row count the report saw)."""
    rows = report.collect()  # one row per table or checked column
    count = next((r["row_count"] for r in rows if "row_count" in r.asDict()), None)
    for row in rows:
        d = row.asDict()
        if d.get("verdict", quality.PASSED) != quality.PASSED or d.get("over_limit", 0):
            return str(d), count
    return None, count


class MedallionRefresh:
    """One refresh of all three entities into ``warehouse`` from raw record DataFrames.

    ``current`` says that the records already are the current row of each id.
    """

    def __init__(self, spark: SparkSession, records: dict[str, DataFrame], warehouse: Warehouse, current: bool = False):
        self.spark, self.records, self.wh, self.current = spark, records, warehouse, current
        self.results: dict[str, TableResult] = {}

    # -- steps --------------------------------------------------------------------------------
    def _write_checked(self, layer: str, name: str, build: Callable[[], DataFrame], key: str = "id",
                       limits: Mapping[str, int] | None = None, unique: bool = False) -> TableResult:
        """Write a table and judge it by what was counted on the way; only repeated keys need a look at the result."""
        try:
            rows, counts = quality.observed(build(), key, limits or {})
            stored = self.wh.write(rows, layer, name)
        except Exception as exc:  # a value the table cannot hold fails this table only
            if not is_value_error(exc):
                raise
            return self._set(TableResult(layer, name, FAILED, reason=_short(exc)))
        found = counts.get
        reason = None if unique else quality.first_failure(found, quality.repeated_keys(stored, key))
        if reason:
            return self._set(TableResult(layer, name, FAILED, reason=reason))
        return self._set(TableResult(layer, name, PUBLISHED, found["row_count"], stored))

    def _assess(self, layer: str, name: str, stored: DataFrame,
               checks: Callable[[DataFrame], list[DataFrame]]) -> TableResult:
        count = None
        for report in checks(stored):
            reason, seen = _check(report)
            if reason:
                return self._set(TableResult(layer, name, FAILED, reason=reason))
            count = seen if seen is not None else count
        if count is None:
            count = stored.count()
        return self._set(TableResult(layer, name, PUBLISHED, count, stored))

    def _adopt_checked(self, layer: str, name: str, stored: DataFrame,
                       checks: Callable[[DataFrame], list[DataFrame]], needs: list[str]) -> TableResult:
        held = self._withhold(layer, name, needs)
        if held:
            return held
        return self._assess(layer, name, stored, checks)

    def adopt_failure(self, layer: str, name: str, reason: str, needs: list[str]) -> TableResult:
        """Report a table that could not be written elsewhere because of a value in it."""
        return self._withhold(layer, name, needs) or self._set(TableResult(layer, name, FAILED, reason=reason))

    def adopt_bronze(self, entity: str, stored: DataFrame) -> TableResult:
        """Gate a bronze table that was written elsewhere (for instance by an incremental merge)."""
        name = f"bronze_{entity}"
        return self._adopt_checked("bronze", name, stored,
                                   lambda t: [quality.gate_report(t.select("id"), name)], [])

    def adopt_dimension(self, entity: str, stored: DataFrame) -> TableResult:
        name = f"dim_{entity}"
        limits = SILVER_LIMITS[name]
        return self._adopt_checked(
            "silver", name, stored,
            lambda t: [quality.gate_report(t.select("id"), name), quality.length_report(t, name, limits)],
            [f"bronze_{entity}"])

    def adopt_bridge(self, entity: str, stored: DataFrame) -> TableResult:
        name, key = BRIDGE[entity]
        return self._adopt_checked("silver", name, stored,
                                   lambda t: [_key_report(t, [key, "character_id"])], [f"bronze_{entity}"])

    def publish_views(self) -> DataFrame:
        run_concurrently(self.view, list(VIEW_INPUTS))
        return self.status()

    def _set(self, result: TableResult) -> TableResult:
        self.results[result.table_name] = result
        return result

    def _withhold(self, layer: str, name: str, needs: list[str]) -> TableResult | None:
        missing = [n for n in needs if n not in self.results or not self.results[n].ok]
        if missing:
            return self._set(TableResult(layer, name, WITHHELD, reason=f"needs {', '.join(missing)}"))
        return None

    def bronze(self, entity: str) -> TableResult:
        name = f"bronze_{entity}"
        rows = self.records[entity].select(*RAW_COLUMNS[entity])
        return self._write_checked("bronze", name, lambda: BRONZE[entity](rows if self.current else current_rows(rows)))

    def dimension(self, entity: str) -> TableResult:
        name = f"dim_{entity}"
        held = self._withhold("silver", name, [f"bronze_{entity}"])
        if held:
            return held
        bronze = self.results[f"bronze_{entity}"].df
        return self._write_checked("silver", name, lambda: DIMENSION[entity](bronze), limits=SILVER_LIMITS[name])

    def bridge(self, entity: str) -> TableResult:
        name, key = BRIDGE[entity]
        held = self._withhold("silver", name, [f"bronze_{entity}"])
        if held:
            return held
        bronze = self.results[f"bronze_{entity}"].df
        # The generator has refused repeated pairs, and an entity without links is no fault.
        return self._write_checked("silver", name, lambda: bridges.bridge_from_bronze(bronze, key, name), key, unique=True)

    def view(self, name: str) -> TableResult:
        needs = list(VIEW_INPUTS[name])
        held = self._withhold("gold", name, needs)
        if held:
            return held
        inputs = [self.results[n].df for n in needs]
        build = getattr(views, name)
        df = build(*inputs)
        df.createOrReplaceTempView(name)
        published = self.spark.table(name)
        return self._set(TableResult("gold", name, PUBLISHED, published.count(), published))

    # -- whole runs ---------------------------------------------------------------------------
    def chain(self, entity: str) -> None:
        """Bronze, then the dimension and (episodes, locations) the bridge of one entity."""
        self.bronze(entity)
        self.dimension(entity)
        if entity in BRIDGE:
            self.bridge(entity)

    def run_silver(self) -> None:
        """The three entity chains are independent, so their Spark jobs are submitted concurrently."""
        run_concurrently(self.chain, [e for e in ENTITIES if e in self.records])

    def run(self) -> DataFrame:
        self.run_silver()
        return self.publish_views()

    def status(self) -> DataFrame:
        order = {"bronze": 0, "silver": 1, "gold": 2}
        results = sorted(self.results.values(), key=lambda r: (order[r.layer], r.table_name))
        rows = [(r.layer, r.table_name, r.row_count if r.ok else None, r.status) for r in results]
        return self.spark.createDataFrame(rows, STATUS_SCHEMA)


def _key_report(df: DataFrame, keys: list[str]) -> DataFrame:
    """Gate-shaped report of a composite key: 'passed' when no key pair repeats or is NULL."""
    from pyspark.sql import functions as F
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    bad = counted.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
                      F.count_if((F.col("n") > 1) | any_null).alias("violations"))
    return bad.select("row_count", F.when(F.col("violations") == 0, F.lit(quality.PASSED))
                      .otherwise(F.lit("key violated")).alias("verdict"))


def _short(exc: Exception) -> str:
    text = str(exc)
    return text.splitlines()[0][:500] if text else type(exc).__name__


def require(result: TableResult) -> DataFrame:
    """The stored table of a step, or ``GateFailed`` explaining why it is missing."""
    if not result.ok:
        raise GateFailed(f"{result.table_name} {result.status}: {result.reason}")
    return result.df


def entity_refresh(spark: SparkSession, records: DataFrame, entity: str, warehouse: Warehouse) -> DataFrame:
    """One entity's chain: bronze, gate, dimension (and bridge), gate. Returns the dimension.

    Raises ``GateFailed`` when bronze fails, so nothing further is written.
    """
    run = MedallionRefresh(spark, {entity: records}, warehouse)
    require(run.bronze(entity))
    if entity in BRIDGE:
        require(run.bridge(entity))
    return require(run.dimension(entity))


def gold_views_publish(run: MedallionRefresh) -> DataFrame:
    """Publish each view whose silver inputs passed; one status row per view."""
    run.run_silver()
    run.publish_views()
    rows = []
    for name in VIEW_INPUTS:
        r = run.results[name]
        rows.append((name, r.row_count if r.ok else None, PUBLISHED if r.ok else WITHHELD))
    return run.spark.createDataFrame(rows, "view_name string, row_count bigint, status string")

