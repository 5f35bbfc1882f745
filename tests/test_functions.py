"""Column rules: properties over generated values, and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layercake.functions import dates, ids, json as jsonf, text

id_texts = st.lists(st.from_regex(r"[0-9]{1,9}", fullmatch=True), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(id_texts, min_size=1, max_size=6))
def test_id_list_text_round_trips(spark, lists):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "k int, ids array<string>")
    out = df.select("k", "ids", ids.id_list_encode("ids").alias("t")) \
        .select("k", "ids", "t", ids.id_list_decode("t").alias("back")).collect()
    for r in out:
        assert r.t == str(list(r.ids))
        assert [x.strip() for x in r.back] == r.ids


def test_text_rules(spark):
    rows = [("a",), ("",), (None,), ("  ",), ("\tb ",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(text.clean_text("v", "unknown")).collect()]
    assert got == ["a", "unknown", "unknown", "", "\tb"]
    codes = {"male": ("MALE", "M"), "female": ("FEMALE", "F")}
    g = spark.createDataFrame([("m",), ("Female",), (" Male",), (None,), ("fem",)], "g string")
    assert [r[0] for r in g.select(text.recode("g", codes, "unkown")).collect()] == [
        "male", "female", "unkown", "unkown", "unkown"]


def test_long_dates(spark):
    rows = [("March 4, 2019",), ("march 04, 2019",), ("  July   17, 2019 ",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "d string").select(dates.parse_long_date("d")).collect()]
    assert got == [dt.date(2019, 3, 4), dt.date(2019, 3, 4), dt.date(2019, 7, 17), None]
    for bad in ("February 30, 2019", "TBA", "2019-03-04"):
        with pytest.raises(Exception):
            spark.createDataFrame([(bad,)], "d string").select(dates.parse_long_date("d")).collect()


def test_url_segment_and_strict_int(spark):
    df = spark.createDataFrame([("https://api.example.test/api/character/12",), ("x/y",)], "u string")
    assert [r[0] for r in df.select(ids.url_segment("u")).collect()] == ["12", None]
    with pytest.raises(Exception):
        spark.createDataFrame([(2**31,)], "v bigint").select(ids.strict_int("v", "v")).collect()
    assert spark.createDataFrame([(7,)], "v bigint").select(ids.strict_int("v", "v")).collect()[0][0] == 7


@pytest.mark.parametrize("body,cls", [
    (None, "missing"), ("", "missing"), ("{oops", "corrupt"), ("{}", "empty"), ("[ ]", "empty"),
    (" null ", "empty"), ('""', "empty"), ("0", "empty"), ("0.0", "empty"), ("false", "empty"),
    ('{"results": []}', "ready"), ("[0]", "ready"), ("1", "ready"), ('"0"', "ready")])
def test_body_classes(spark, body, cls):
    df = spark.createDataFrame([(body,)], "b string")
    assert df.select(jsonf.body_class("b")).collect()[0][0] == cls
    assert df.select(jsonf.is_usable_json("b")).collect()[0][0] == (cls == "ready")


def test_results_array_keeps_member_order(spark):
    body = '{"info": {}, "results": [{"b": 1, "a": "Zé/x"}, {"id": "0123"}]}'
    got = spark.createDataFrame([(body,)], "b string").select(F.explode(jsonf.results_array("b"))).collect()
    assert [r[0] for r in got] == ['{"b":1,"a":"Zé/x"}', '{"id":"0123"}']
