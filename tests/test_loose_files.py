"""Lists, notices and responses read from files that were made elsewhere."""

import os
import time

import pytest

from aerobrief.plans import jobs
from aerobrief.sources import tables


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return path


def test_reference_lists(spark, tmp_path):
    airports = _write(tmp_path, "a.csv", 'any,header,at,all,here\naaaa,"First, ""old""",x,y,z\nBBBB\n AAAA ,"New\nname",,,\nCCCC, ,,,\n')
    glossary = _write(tmp_path, "g.csv", "Farsi,English\n یک ,RWY\n,TWY\nدو,RWY\n")
    rows = {(r.list, r.entry): r.value for r in jobs.import_reference_lists(spark, airports, glossary).collect()}
    assert rows == {("airports", "AAAA"): "New\nname", ("glossary", "RWY"): "دو", ("glossary", "TWY"): ""}
    other = _write(tmp_path, "other.csv", "English,Persian\nRWY,x\n")
    assert jobs.import_reference_lists(spark, f"{tmp_path}/none.csv", other).isEmpty()


HEADER = "ICAO,NOTAM No,Q Code,From,To,Schedule,Text,Lower Limit,Upper Limit,Created Time"


def test_notice_files_without_summaries(spark, tmp_path):
    store = _write(tmp_path, "store.csv", f'{HEADER},Farsi\nAAAA,1,,,,,old text,,,,"خلاصه, ""a"""\n')
    sections = _write(tmp_path, "s.csv", f'{HEADER}\naaaa,1,,,,,new text,,,\nAAAA,2,,0012,," spaced\n""text"" ",,,,\n')
    table = _write(tmp_path, "t.csv", "Farsi," + HEADER + "\n,AAAA,2,Q,,,,table text,,,\n")
    merged = {r.notam_no: r for r in jobs.merge_notice_files(spark, store, sections, table, f"{tmp_path}/out").collect()}
    assert (merged["1"].text, merged["1"].summary) == ("old text", 'خلاصه, "a"')
    assert (merged["2"].valid_from, merged["2"].valid_to, merged["2"].schedule) == ("0012", None, ' spaced\n"text" ')
    assert jobs.merge_notice_files(spark, f"{tmp_path}/none", sections, table, f"{tmp_path}/out2").count() == 2
    with pytest.raises(Exception):
        jobs.merge_notice_files(spark, store, f"{tmp_path}/none", table, f"{tmp_path}/out3")
