"""CSV exchange files: export current records, load them into bronze tables.

The exchange format is a header line, then one record per line; a field holding
a comma, a double quote, CR or LF is quoted with inner quotes doubled; NULL and
'' are both an empty field; id lists are written as ``['12', '7']``.

Each endpoint's export is one CSV dataset (a folder of part files, each with
the header) written in parallel by all tasks; merging it into a single file
would funnel the whole table through one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions.ids import id_list_encode, url_ids
from layercake.functions.text import fit_varchar
from layercake.model import BRONZE_LIMITS, LIST_FIELD

CSV_COLUMNS = {
    "character": ("id", "name", "status", "type", "gender", "image"),
    "episode": ("id", "name", "air_date", "episode", "char_ids"),
    "location": ("id", "name", "type", "dimension", "char_ids"),
}

# Fixed read schema of each exported file (bronze column types).
CSV_SCHEMA = {
    "character": "id string, name string, status string, type string, gender string, image string",
    "episode": "id int, name string, air_date string, episode string, char_ids string",
    "location": "id int, name string, type string, dimension string, char_ids string",
}

WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "emptyValue": "", "nullValue": "",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n",
}
READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST"}


def export_rows(current: DataFrame, entity: str) -> DataFrame:
    """Current records in exchange columns: id lists rendered as list text."""
    cols: list[Column] = [F.col("id").cast("string").alias("id")]
    for c in CSV_COLUMNS[entity][1:]:
        if c == "char_ids":
            cols.append(id_list_encode(url_ids(LIST_FIELD[entity])).alias("char_ids"))
        else:
            cols.append(F.col(c))
    return current.select(*cols)


def csv_field(c: Column) -> Column:
    """One field as the exchange format writes it."""
    needs_quotes = c.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(c)


def csv_line(columns: list[str]) -> Column:
    """The data line of a row, without line terminator."""
    return F.concat_ws(",", *[csv_field(F.col(c).cast("string")) for c in columns])


def write_csv(rows: DataFrame, path: str) -> None:
    """Replace the CSV dataset at ``path`` (header plus records)."""
    rows.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Read an exported dataset with its fixed schema: header skipped, quoted fields unquoted,
    empty fields as NULL; a malformed line fails the read."""
    return spark.read.schema(CSV_SCHEMA[entity]).options(**READ_OPTIONS).csv(path)


def read_csv_text(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Read an exported dataset with every column as text, empty fields as NULL."""
    schema = ", ".join(f"{c} string" for c in CSV_COLUMNS[entity])
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def bronze_from_csv(rows: DataFrame, entity: str, limits: Mapping[str, int] | None = None) -> DataFrame:
    """Apply the bronze text limits to loaded CSV rows (trailing-space excess cut, other excess fails)."""
    limits = BRONZE_LIMITS[entity] if limits is None else limits
    return rows.select(*[
        fit_varchar(F.col(c), limits[c], f"bronze {entity}.{c}").alias(c) if c in limits else F.col(c)
        for c in rows.columns
    ])
