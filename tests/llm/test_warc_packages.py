"""Web archives against the pages they were written from."""

import base64
import hashlib

from revdesk.llm.warc_packages import read_packages, write_packages


def test_records_equal_the_pages(spark, scratch):
    # Made-up pages: copies, empty and very long ones, repeated ids, and columns named like inner ones.
    bodies = ["<p>é</p>", "", None, "x" * 3_000_000, "<p>own</p>", "<p>é</p>", "x" * 3_000_000, "", "<p>é</p>"]
    pages = [(10 - k, f"http://a/{k}", body, "k", "f") for k, body in enumerate(bodies)] + [(10, "http://a/0", bodies[0], "k", "f"), (2, "u", bodies[8], "k", "f"), (None, None, bodies[4], "k", "f")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, key string, first string")
    write_packages(table.repartition(3), f"{scratch}/packages").collect()

    smallest = {}
    for page, _, body, *_ in pages:
        if page is not None:
            smallest[body or ""] = min(page, smallest.get(body or "", page))
    want = []
    for page, _, body, *_ in pages:
        data, first = (body or "").encode(), smallest[body or ""]
        revisit = page != first
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((str(page), len(data), digest, "revisit" if revisit else "response", str(first) if revisit else "None", None if revisit else data))
    rows = read_packages(spark, f"{scratch}/packages").collect()
    got = [(str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, str(r.refers_to), None if r.payload is None else bytes(r.payload)) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_no_pages_give_no_records(spark, scratch):
    write_packages(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none").collect()
    assert read_packages(spark, f"{scratch}/none").collect() == []
