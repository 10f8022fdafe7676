"""Intermediate tables: kept by default, deleted at the end of a clearing block."""

import pytest

from aerobrief.session import clearing_saved, saved
from aerobrief.sinks import files


def _folder(df):
    return df.inputFiles()[0].rsplit("/", 1)[0]


def test_only_tables_saved_in_the_block_are_deleted(spark):
    before = _folder(saved(spark.range(3), "test-kept"))
    with clearing_saved(spark):
        inside = saved(spark.range(3), "test-cleared")
        assert inside.count() == 3
        folder = _folder(inside)
    with pytest.raises(ZeroDivisionError), clearing_saved(spark):
        failed = _folder(saved(spark.range(3), "test-cleared"))
        1 / 0
    assert files.exists(spark, before) and not files.exists(spark, folder) and not files.exists(spark, failed)
