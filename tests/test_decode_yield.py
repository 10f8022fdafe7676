"""How many notices pages yield, against a count page by page."""

import re

from aerobrief.functions import html_records
from aerobrief.plans import jobs

READERS = {"notice_table": html_records.table_records, "notice_sections": html_records.section_records}


def test_yield_of_collected_pages(spark, tables_dir):
    want = {provider: [0, 0, 0] for provider in READERS}
    for p in spark.read.parquet(f"{tables_dir}/payloads.parquet").collect():
        if p["provider"] in READERS and p["status"] is not None and p["status"] < 400 and p["body"]:
            records = READERS[p["provider"]](p["body"])
            numbered = sum(bool(re.search(r"[A-Z]\d{4}/\d{2}", r, re.ASCII)) for r in records)
            for i, n in enumerate((1, len(records), numbered)):
                want[p["provider"]][i] += n
    got = jobs.payload_decode_yield(spark, tables_dir).collect()
    assert {r["provider"]: [r["usable_payloads"], r["records"], r["numbered"]] for r in got} == want
