"""Loading saved page files. Their texts are made up, one with deliberately broken bytes."""

from __future__ import annotations

from datetime import datetime

from matchflow.sources.saved_pages import load_saved_pages


def test_files_come_back_to_the_character(spark, tmp_path):
    folder = tmp_path / "saved pages+"
    folder.mkdir()
    texts = {"a.html": "\r\n <h2>Zápas &amp; š\x85</h2>\r\t\n ", "b c%.html": "", "d/e.html": "<p>𝔘", "f.html": "<p>𝔘"}
    (folder / "d").mkdir()
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    (folder / "broken.html").write_bytes(b"ok \xff\xfe")
    (folder / "stray.html").write_bytes(b"no record")
    when = datetime(2024, 1, 2, 3, 4, 5, 678901)
    names = [*texts, "broken.html", "absent.html"]
    records = spark.createDataFrame(
        [(name, i, "shop", "table", None, when, when) for i, name in enumerate(names)],
        "file string, page_id long, bookmaker string, layout string, url string, captured_at timestamp, "
        "received_at timestamp")

    def load(known=records):
        return load_saved_pages(spark, str(folder), known, f"{tmp_path}/pages", f"{tmp_path}/bad")
    first = {r["page_id"]: r for r in load(records.where("page_id <> 3")).collect()}
    assert {i: r["html"] for i, r in first.items()} == dict(enumerate(list(texts.values())[:3]))
    assert first[0]["captured_at"] == when
    assert {(r["path"].split("/")[-1], r["reason"]) for r in spark.read.parquet(f"{tmp_path}/bad").collect()} \
        == {("broken.html", "not UTF-8"), ("stray.html", "no record"), ("f.html", "no record")}
    # A later record adds its own page only; loading again adds nothing.
    for _ in range(2):
        assert sorted(r["page_id"] for r in load().collect()) == [0, 1, 2, 3]
