"""Odd rows, clashing columns and very long texts. Personal data and credentials in
them are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import pytest

from tenantpulse.llm import decontamination, language_id, personal_data, secret_scan, toxicity, web_archives

CLASHING = ("doc_id long, text string, secret_spans string, secret_blob string, text_key string, "
            "n_tokens string, rank string")
# The forms as the operator's users know them, each tried from every place in a text.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}


def test_addresses_equal_a_plain_search():
    rng = random.Random(4)
    for _ in range(4000):
        text = "".join(rng.choices("aB1..@@- é_%", k=rng.randint(0, 30)))
        found = personal_data.pattern_spans(text)
        for order, kind in enumerate(("email", "ip")):
            want = [(m.start(), m.end()) for m in re.finditer(PLAIN[kind], text)
                    if kind == "email" or all(int(part) <= 255 for part in m[0].split("."))]
            assert [(a, b) for a, o, b in found if o == order] == want


@pytest.mark.parametrize("text", ["a" * 10**6 + "@", "1" * 10**6, "a1" * 500_000 + "@b", "@a" * 500_000])
def test_patterns_take_long_unbroken_texts_in_their_stride(text):
    start = time.process_time()
    personal_data.pattern_spans(text)
    assert time.process_time() - start < 3


def test_columns_that_clash_are_kept(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    rows = [(1, "password: abcdefghij0123456789 rest", *"abcde"), (1, "password: abcdefghij0123456789 rest", *"abcde"),
            (None, None, *"fghij"), (2, "before " + item + " after", *"klmno")]
    docs = spark.createDataFrame(rows, CLASHING)
    masked = secret_scan.mask_secrets(spark, docs)
    assert masked.columns == docs.columns
    got = sorted(masked.collect(), key=lambda r: (r.doc_id or 0, r.text or ""))
    assert [tuple(r)[2:] for r in got] == [tuple("fghij"), tuple("abcde"), tuple("abcde"), tuple("klmno")]
    assert "abcdefghij" not in got[1].text and got[3].text == rows[3][1]
    items = spark.createDataFrame([(9, item)], "item_id long, text string")
    left = decontamination.drop_leaking(spark, docs, items)
    assert left.columns == docs.columns and left.where("doc_id = 2").count() == 0 and left.count() == 3
    assert [r.doc_id for r in decontamination.leaking_documents(spark, docs, items).collect()] == [2]
    assert decontamination.leaking_documents(spark, docs.limit(0), items).collect() == []


def test_toxicity_of_no_documents(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, toxic int")
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert toxicity.score_toxicity(spark, docs, labels).collect() == []


def test_numbers_and_signs_are_no_letters(spark):
    rows = [(i, "the cat sat on the mat" if i % 2 else "die Katze sitzt auf der Matte", "en" if i % 2 else "de")
            for i in range(40)]
    docs = spark.createDataFrame([*rows, (90, "½ ² 12 !", None), (91, None, "en")], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(spark, docs).collect()}
    assert found[90] == found[91] == "und" and found[1] == "en" and found[2] == "de"


def test_archives_are_read_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archives, "TASK_BYTES", 1000)
    monkeypatch.setattr(web_archives, "BLOCK_BYTES", 500)
    rng = random.Random(1)
    rows = [(i, f"http://x/{i}", "".join(rng.choices("abcdefgh<>", k=400))) for i in range(100)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = web_archives.read_archives(web_archives.write_archives(spark, pages, str(tmp_path)))
    assert records.rdd.getNumPartitions() > 5
    assert {r.page_id: r.payload.decode() for r in records.collect()} == {i: html for i, _, html in rows}
    assert web_archives.read_archives(web_archives.write_archives(
        spark, pages.limit(0), str(tmp_path / "none"))).collect() == []
