"""Inputs that readers once got wrong. All texts here are made up for the tests."""

import datetime

import pytest
from pyspark.sql import functions as F
from aerobrief.functions import html_records
from aerobrief.operators.payloads import json_string_field
from aerobrief.plans import jobs


def test_only_one_whole_json_object_is_read(spark):
    bodies = {
        '{"raw":"A"} junk': None, "{'raw':'B'}": None, '{"raw":"x","raw":12}': None, '{"raw":1,"raw":"last"}': "last",
        '{"raw":"ok"}': "ok", '{"raw":null}': None, "{}": None, '{"raw":"cut': None, '{"raw":"a"},{"raw":"b"}': None, "[1]": None,
    }
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", json_string_field(F.col("body"), "raw").alias("raw"))
    assert {r["body"]: r["raw"] for r in rows.collect()} == bodies


def test_a_bare_less_than_sign_keeps_its_spaces():
    assert html_records.parse("<p>VIS < 550M</p>").text() == "VIS < 550M"
    assert html_records.parse("<p>a &lt; b <b> c </b></p>").text() == "a < bc"


def test_exported_observations_equal_their_input(spark, tables_dir):
    want, got = jobs.decode_observations(spark, tables_dir), jobs.export_observations(spark, tables_dir)
    assert want.where("raw_metar = ''").count() > 0 or tables_dir.endswith("odd")
    assert want.count() == got.count() and want.select(got.columns).exceptAll(got).isEmpty()
