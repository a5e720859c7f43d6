"""Archive conversion, URL templates and embedding groups on small made-up tables."""

from __future__ import annotations

import gzip
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hrlens.llm import embedding_dedup, legacy_archive, url_templates


def record(url, page, payload, more=""):
    block = f"HTTP/1.1 200 OK\r\nX-Key: {page}\r\n\r\n".encode() + payload
    return f"{url} 192.0.2.1 20240102030405 text/html {more}{len(block)}\n".encode() + block + b"\n"


def archive(version, fields, *records):
    head = f"{version} 0 made-up\n{fields}\n".encode()
    return f"filedesc://a.arc 0.0.0.0 20240102030405 text/plain {len(head)}\n".encode() + head + b"\n" + b"".join(records)


def test_both_arc_versions_become_warc(spark, tmp_path):
    page = "é\r\n\r\n".encode() * 40
    one = archive(1, "URL IP-address Archive-date Content-type Archive-length", record("http://a/x y", 7, page), record("http://a/", 8, b""))
    fields = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
    two = gzip.compress(archive(2, fields, record("http://b/", 3, page, "200 - - 0 a.arc "), record("http://b/1", 4, b"", "200 - - 0 a.arc ")))
    files = spark.createDataFrame([("one", one), ("two", two), ("none", b""), ("null", None)], "path string, content binary")
    rows = {r.key: r for r in legacy_archive.convert_archives(files, str(tmp_path / "warc"), "X-Key").collect()}
    assert {key: (r.payload_bytes, r.record_type, r.refers_to) for key, r in rows.items()} == {
        3: (len(page), "response", None),
        7: (len(page), "revisit", 3),
        4: (0, "response", None),
        8: (0, "response", None),
    }
    assert rows[3].payload_digest == rows[7].payload_digest
    found = legacy_archive.read_archives(spark, str(tmp_path / "warc")).where("record_type = 'revisit'").first()
    assert found.uri == "http://a/x y" and found.date == "2024-01-02T03:04:05Z"


def test_odd_dates_do_not_end_the_conversion(spark, tmp_path):
    dates = {"20240102030405": "2024-01-02T03:04:05Z", "202401020304": "2024-01-02T03:04:00Z", "2024": "2024-01-01T00:00:00Z"}
    dates |= {date: "1970-01-01T00:00:00Z" for date in ("20240231000000", "20241", "-", "2024010203040599")}
    records = [record("http://a/", i, b"text").replace(b"20240102030405", date.encode()) for i, date in enumerate(dates)]
    whole = archive(1, "URL IP-address Archive-date Content-type Archive-length", *records)
    files = spark.createDataFrame([("one", whole)], "path string, content binary")
    assert legacy_archive.convert_archives(files, str(tmp_path / "warc"), "X-Key").count() == len(dates)
    found = legacy_archive.read_archives(spark, str(tmp_path / "warc")).collect()
    assert sorted(r.date for r in found) == sorted(dates.values())


def members(content):
    """The gzip members of a file, each opened by itself."""
    while content:
        one = zlib.decompressobj(wbits=31)
        yield one.decompress(content)
        content = one.unused_data


def test_each_record_is_a_gzip_member(spark, tmp_path):
    records = [record("http://a/", i, bytes([i]) * i * 99) for i in range(40)]
    whole = archive(1, "URL IP-address Archive-date Content-type Archive-length", *records)
    files = spark.createDataFrame([("one", whole)], "path string, content binary")
    legacy_archive.write_archives(legacy_archive.read_legacy_archives(files), str(tmp_path / "warc"))
    found = [m for path in (tmp_path / "warc").glob("part-*") for m in members(path.read_bytes())]
    assert len(found) == 40 and all(m.startswith(b"WARC/1.1") and m.count(b"WARC-Record-ID") == 1 for m in found)


def test_members_of_large_records_end_with_the_separator():
    records = [b"", b"small", b"x" * (1 << 24), b"y" * ((1 << 24) + 5)]
    for packed in legacy_archive._members(iter([pa.RecordBatch.from_arrays([pa.array(records)], ["record"])])):
        parts = [list(members(member.as_py() + b"\0")) for member in packed["member"]]
    assert parts == [[b""], [b"small"], [records[2], b""], [records[3], b""]]


def test_a_cut_archive_is_an_error():
    whole = archive(1, "URL IP-address Archive-date Content-type Archive-length", record("http://a/", 1, b"text"))
    with pytest.raises(ValueError, match="ends inside"):
        list(legacy_archive.arc_records("a", whole[:-4]))


def test_url_rules_and_learned_templates(spark):
    rules = (("block", "site.test", "/ads/"), ("allow", "site.test", "/ads/own/"), ("block", "bad.test", "/x/1"))
    urls = ["http://WWW.Site.test/ads/1?q", "http://site.test/ads/own/2", "http://site.test/news/3", None, "no scheme", "x://mysite.test/ads/1"]
    urls += [f"http://bad.test/x/{n}" for n in range(100, 140)] + ["http://bad.test/x/99#end"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_templates.filter_urls(pages, rules=rules).collect()}
    assert rows[0] == ("www.site.test", "/ads/1", "site.test/ads/", "block")
    assert rows[1][2:] == ("site.test/ads/own/", "allow") and rows[2][2:] == (None, "allow")
    assert rows[3] == rows[4] == ("", "", None, "allow") and rows[5][2:] == (None, "allow")
    assert rows[46] == ("bad.test", "/x/99", None, "block")


def verdicts(spark, rules, **urls):
    """The verdicts on ``count`` numbered pages below each start, by name."""
    rows = [(name, f"http://site.test{start}{i}") for name, (start, count) in urls.items() for i in range(100, 100 + count)]
    found = url_templates.filter_urls(spark.createDataFrame(rows, "page_id string, url string"), rules=rules)
    return {r.page_id: r.verdicts for r in found.groupBy("page_id").agg(F.array_sort(F.collect_set("verdict")).alias("verdicts")).collect()}


def test_small_sections_of_a_large_host_are_judged_by_themselves(spark):
    rules = (("allow", "site.test", "/fr/"), ("block", "site.test", "/de/"))
    found = verdicts(spark, rules, fr=("/fr/p", 6000), de=("/de/p", 60), about=("/about/p", 30))
    assert found == {"fr": ["allow"], "de": ["block"], "about": ["allow"]}


def test_templates_without_labelled_urls_are_allowed(spark):
    found = verdicts(spark, (("block", "site.test", "/de/"),), de=("/de/p", 30), news=("/news/p", 50))
    assert found == {"de": ["block"], "news": ["allow"]}


def test_labelled_urls_block_pages_that_no_rule_decides(spark):
    # Made-up labels: the shop's pages were judged bad by hand, its news good; one label is missing.
    urls = [f"http://site.test/{part}/{i}" for part in ("shop", "news", "about") for i in range(30)] + ["http://site.test/shop/own/1", None]
    labels = [(f"http://SITE.test/{part}/{i}?from=x", part == "shop") for part in ("shop", "news") for i in range(900, 925)]
    labels += [("http://site.test/about/1", None), (None, False)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame(labels, "url string, blocked boolean")
    rows = url_templates.filter_urls(pages, rules=(("allow", "site.test", "/shop/own/"),), labelled=labelled).collect()
    assert len(rows) == len(urls)
    assert {r.page_id for r in rows if r.verdict == "block"} == set(range(30))


def test_templates_differ_in_deep_segments(spark):
    deep = "/a/b/c/d/e/f"
    found = verdicts(spark, (("block", "site.test", f"{deep}/ads/1"),), ads=(f"{deep}/ads/", 60), more=(f"{deep}/ads/9", 5), news=(f"{deep}/news/", 30))
    assert found == {"ads": ["block"], "more": ["block"], "news": ["allow"]}


def test_vector_groups_equal_brute_force(spark):
    pick = np.random.default_rng(2)
    base = pick.normal(size=(60, 64))
    near = base[:30] + pick.normal(size=(30, 64)) * 0.12
    vectors = [v.tolist() for v in np.concatenate([base, near, base[:5] * 3])]
    rows = [(i, v, 1 + i % 2 * (i < 4)) for i, v in enumerate(vectors)]
    rows += [(200, None, 1), (201, [0.0] * 64, 1), (202, [None] + [1.0] * 63, 1), (203, [float("nan")] * 64, 1), (204, vectors[0], None), (205, vectors[9], 1), (206, [], 1)]
    sound = [r for r in rows if r[0] < 200 or r[0] == 205]
    unit = np.array([v for _, v, _ in sound])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    labels = np.array([label for *_, label in sound])
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embedding_dedup.similar_vectors(frame).collect()}
    assert len(found) == len(rows)
    reached = linked
    while ((more := reached @ linked) != reached).any():
        reached = more
    for i, (vec_id, _, _) in enumerate(sound):
        assert found[vec_id].n_links == linked[i].sum() - 1
        assert found[vec_id].component_id == min(sound[j][0] for j in np.flatnonzero(reached[i]))
    assert all(found[i].n_links == 0 and found[i].kept for i in (200, 201, 202, 203, 204, 206))
