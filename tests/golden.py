"""A small hand-made set of raw record tables covering each default, empty lists,
dangling ids and the wrong-key residency view. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

URL = "https://api.example.test/api/character/{}"
T0 = dt.datetime(2026, 1, 5, 12, 0, tzinfo=dt.timezone.utc)

CHARACTER_SCHEMA = ("id bigint, name string, status string, type string, gender string, image string, "
                    "fetched_at timestamp")
EPISODE_SCHEMA = "id bigint, name string, air_date string, episode string, characters array<string>, fetched_at timestamp"
LOCATION_SCHEMA = "id bigint, name string, type string, dimension string, residents array<string>, fetched_at timestamp"
RESPONSE_SCHEMA = ("response_id bigint, endpoint string, page int, request_url string, fetched_at timestamp, "
                   "status_code int, body string")


def urls(*ids):
    return [URL.format(i) for i in ids]


CHARACTERS = [
    (1, " Ada ", "Alive", "", "Female", "i1", T0),
    (2, 'Bo, "Jr"', None, "Robot", "m", "i2", T0),
    (3, None, "Dead", "  ", " Male", "i3", T0),
    (4, "Di", "unknown", None, "Genderless", "i4", T0),
]
EPISODES = [
    (10, "First", "March 4, 2019", "S01E01", urls(1, 2, 99), T0),
    (11, None, "December 25, 2020", None, urls(2, 3), T0),
    (12, "Empty", None, "S01E03", [], T0),
]
LOCATIONS = [
    (1, "Port", "Planet", "D-1", urls(2, 4), T0),
    (2, None, "", None, [], T0),
    (7, " Rim ", "Station", "unknown", urls(2, 99), T0),
]


def write_tables(spark, folder, characters=CHARACTERS, episodes=EPISODES, locations=LOCATIONS, responses=()):
    spark.createDataFrame(list(characters), CHARACTER_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/character_records.parquet")
    spark.createDataFrame(list(episodes), EPISODE_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/episode_records.parquet")
    spark.createDataFrame(list(locations), LOCATION_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/location_records.parquet")
    spark.createDataFrame(list(responses), RESPONSE_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/api_responses.parquet")
    return folder
