"""Web archives in ZIP packages: an exact round trip, and packages that the standard library can open."""

import io
import os
import zipfile

import pytest

from marquee.llm import web_archives as W

# Made-up pages for the test: null and empty html, equal payloads, repeated rows, odd addresses.
PAGES = [(1, "http://a.example/x y", "<p>é</p>"), (2, None, None), (3, "u\r\nBad: header", ""), (4, "v", "<p>é</p>"),
         (5, "w", "only once\r\n\r\nblank lines"), (6, "w", "<p>é</p>"), (6, "w", "<p>é</p>"), (None, "z", "no id")]


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, 9) for p in PAGES], "page_id long, url string, html string, refers_to int")
    folder = W.write_archives(pages.repartition(3))
    rows = sorted(W.read_archives(spark, folder, split_bytes=300).collect(), key=lambda r: r.page_id)
    assert [(r.page_id, r.record_type, r.refers_to) for r in rows] == [
        (1, "response", None), (2, "response", None), (3, "revisit", 2), (4, "revisit", 1), (5, "response", None),
        (6, "revisit", 1), (6, "revisit", 1)]
    texts = {p: (h or "").encode() for p, _, h in PAGES}
    for r in rows:
        assert r.payload_bytes == len(texts[r.page_id])
        assert r.payload_digest == W.payload_digest(texts[r.page_id])
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == texts[r.page_id]


def test_empty_table(spark):
    folder = W.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))
    assert W.read_archives(spark, folder).count() == 0


def test_packages_follow_the_zip_format(tmp_path):
    path = os.path.join(tmp_path, "p.wacz")
    package = W.PackageWriter(open(path, "wb"))
    package.write(b"record one")
    package.close(b"[1, 0, 10]\n")
    with zipfile.ZipFile(path) as z:
        assert z.testzip() is None
        assert z.read("archive/data.warc.gz") == b"record one"


@pytest.mark.parametrize("comment", [b"", b"a comment"])
def test_reader_takes_packages_without_wide_fields(comment):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.comment = comment
        z.writestr("archive/one", b"abc")
        z.writestr("archive/two", b"packed" * 9, zipfile.ZIP_DEFLATED)
    one, two = W.list_members(out, len(out.getvalue()))
    start = W.member_start(out, one)
    assert out.getvalue()[start:start + one.size] == b"abc"
    with pytest.raises(ValueError, match="compressed"):
        W.member_start(out, two)
