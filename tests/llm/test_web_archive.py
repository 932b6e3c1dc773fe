"""Archives hold every page: payloads, revisits, pushed filters, damaged and compressed files."""

from __future__ import annotations

import glob
import gzip
import hashlib
import json
import os

import numpy as np
import pyarrow as pa
import pytest

from inboxlens.llm import files, web_archive

LONG = "é" * 60
PAGES = [
    (5, "http://a.example/1", LONG),
    (2, "http://a.example/2", LONG),
    (2, "http://a.example/2", LONG),
    (None, None, LONG),
    (7, "http://ä.example/\r\nWARC/1.1", "short\r\n\r\nWARC/1.1\r\n"),
    (8, "", "short\r\n\r\nWARC/1.1\r\n"),
    (9, "http://b.example/", None),
    (10, "http://b.example/", ""),
    (11, "http://c.example/", "x" * 200_000),
    (12, "http://ä.example/é?ü=1", "short"),
]


@pytest.fixture
def folder(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id bigint, url string, html string, payload string")
    web_archive.write_archives(pages.coalesce(2), f"file://{tmp_path}/archive")
    return f"file://{tmp_path}/archive"


def test_every_page_comes_back(spark, folder):
    rows = web_archive.record_report(web_archive.read_archives(spark, folder)).collect()
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest) for r in rows) == sorted(
        (str(i), len((t or "").encode()), digest(t)) for i, _, t in PAGES
    )
    shared = [r for r in rows if r.payload_digest == digest(LONG)]
    assert sorted((r.record_type, r.refers_to, r.page_id) for r in shared if r.record_type == "response") == [("response", None, 2)]
    assert {r.refers_to for r in shared if r.record_type == "revisit"} == {2} and len(shared) == 4
    assert all(r.record_type == "response" for r in rows if r.payload_digest != digest(LONG))


def test_filters_and_payloads(spark, folder):
    rows = web_archive.read_archives(spark, folder, with_payload=False)
    assert "payload" not in rows.columns
    assert rows.filter("record_type = 'revisit'").count() == 3
    assert rows.filter("url = 'http://b.example/' and page_id > 9").count() == 1
    assert rows.filter("url = 'http://ä.example/é?ü=1'").count() == 1
    payloads = {r.page_id: r.payload for r in web_archive.read_archives(spark, folder).filter("record_type = 'response'").collect()}
    assert bytes(payloads[11]) == b"x" * 200_000 and bytes(payloads[7]) == PAGES[4][2].encode()


def test_payloads_stay_when_the_order_changes(spark, tmp_path):
    def shuffled(batches):
        for batch in batches:
            yield batch.take(pa.array(np.random.default_rng().permutation(batch.num_rows)))

    schema = "page_id bigint, url string, html string"
    pages = spark.createDataFrame([(k, "", f"{k % 5}" * 200) for k in range(400)], schema).coalesce(1)
    web_archive.write_archives(pages.mapInArrow(shuffled, schema), f"file://{tmp_path}/archive")
    rows = web_archive.read_archives(spark, f"file://{tmp_path}/archive").collect()
    assert len(rows) == 400
    assert sorted(r.page_id for r in rows if r.record_type == "response") == [0, 1, 2, 3, 4]


def test_compressed_and_cut_off_archives(spark, folder, tmp_path):
    other = tmp_path / "other"
    other.mkdir()
    whole = b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{tmp_path}/archive/*.warc")))
    (other / "all.warc.gz").write_bytes(gzip.compress(whole))
    (other / files.MANIFEST).write_text(json.dumps([{"partition": 0, "name": "all.warc.gz", "items": len(PAGES)}]))
    assert web_archive.read_archives(spark, f"file://{other}").count() == len(PAGES)
    (other / "all.warc.gz").write_bytes(gzip.compress(whole[:-5000]))  # deliberately cut off
    with pytest.raises(Exception, match="ends inside a record"):
        web_archive.read_archives(spark, f"file://{other}").collect()


def test_no_pages(spark, tmp_path):
    web_archive.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), f"file://{tmp_path}/none")
    assert web_archive.read_archives(spark, f"file://{tmp_path}/none").count() == 0
    assert os.path.exists(f"{tmp_path}/none/{files.MANIFEST}")
