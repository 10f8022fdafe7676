"""Operators that return whole rows keep every column, whatever its name; made-up rows."""

import pytest

from aerobrief.llm import language, mixing, near_duplicates, secret_scan

SECRET = "ab12" * 10  # a made-up credential
NAMES = ["near_row", "mix_row", "secrets", "_secrets", "_mix_copies", "_mix_copy", "_mix_row", "_near_row", "row", "copies", "col", "Secrets_"]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["one two three four five six seven", f"token = {SECRET}", "eight nine ten"]
    rows = [(i, t, "en", "s", *[f"{c}{i}" for c in NAMES]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *NAMES])


@pytest.mark.parametrize("stage", [near_duplicates.drop_near_duplicates, mixing.apply_mix, secret_scan.mask_secrets])
def test_extra_columns_stay(docs, stage):
    before = {r["doc_id"]: r[4:] for r in docs.collect()}
    after = stage(docs)
    assert after.columns == docs.columns
    rows = after.collect()
    assert rows and all(r[4:] == before[r["doc_id"]] for r in rows)


def test_numbers_are_no_letters():
    model = language.LanguageModel({"a": ["en"]})
    assert [model.predict(t)[0] for t in ("½", "² ③", "", None, "12")] == ["und"] * 5
