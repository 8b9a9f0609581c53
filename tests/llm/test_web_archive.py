import io
import random
import zipfile

import pytest

from retailscope.llm import web_archive, zip_ranges
from retailscope.llm.web_archive import archive_pages, payload_digest


def test_members_are_found_in_any_directory_form(monkeypatch):
    data = {"a/one": b"x" * 1000, "two é": b"", "three": bytes(range(256)) * 9}
    for wide in (False, True):
        for prefix, comment in ((b"", b""), (b"some bytes before", b"a comment"), (b"", b"PK" * 300)):
            file = io.BytesIO()
            if wide:  # makes the writer use ZIP64 records for small files too
                monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
                monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
            with zipfile.ZipFile(file, "w") as z:
                z.comment = comment
                for name, content in data.items():
                    z.writestr(name, content)
                z.writestr("packed", b"y" * 5000, zipfile.ZIP_DEFLATED)
            monkeypatch.undo()
            raw = prefix + file.getvalue()
            found = zip_ranges.members(io.BytesIO(raw), len(raw))
            assert {m.name: raw[m.offset : m.offset + m.length] for m in found if m.stored} == data
            assert [m.name for m in found if not m.stored] == ["packed"]
    with pytest.raises(ValueError):
        zip_ranges.members(io.BytesIO(b"no archive"), 10)


@pytest.mark.parametrize("limits", [{}, {"MAX_BROADCAST_ROWS": 1, "MAX_READERS": 2}])
def test_pages_come_back(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(web_archive, name, value)
    rng = random.Random(5)
    pages = [(i, f"https://example.org/{i}\r\n x", rng.choice(["", "é\r\n\r\n<p>", "same", f"page {i} " * i])) for i in range(200)]
    pages += [(300, None, None), (None, "https://example.org", "same"), (None, "x", "only here"), (7, "again", "once")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5).selectExpr("*", "'?' AS digest", "1 AS response")
    largest = {}
    for i, _, html in pages:
        if i is not None:
            largest[html or ""] = max(i, largest.get(html or "", 0))
    expected = []
    for i, _, html in pages:
        payload = (html or "").encode()
        response = largest.get(html or "", i) == i
        expected.append((i, len(payload), payload_digest(payload), "response" if response else "revisit", None if response else largest[html or ""]))
    assert sorted(map(tuple, archive_pages(df).collect()), key=repr) == sorted(expected, key=repr)
    assert archive_pages(df.limit(0)).count() == 0
