"""Landing files under dated RAW prefixes: exact bytes, the winner per path, failures reported."""

from __future__ import annotations

import datetime as dt
import os

from lakekit.sources import landing


def test_credit_files_are_copied_byte_for_byte(spark, workdir):
    rows = [
        ("/in/a/movies_1.csv", 2, "tt1|Crème|x"),
        ("/in/a/movies_1.csv", 1, "id|tituloPincipal|z"),
        ("/in/a/movies_1.csv", 3, ""),
        ("/in/b/movies_2.csv", 1, "id,comma,file\r"),
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no bigint, line string")
    manifest = {r.source: r for r in landing.land_credit_files(lines, workdir, 2025, 9, 3).collect()}
    a = manifest["/in/a/movies_1.csv"]
    assert a.target == "RAW/Local/CSV/Movies/2025/9/3/movies_1.csv" and a.status == "ok" and a.error is None
    with open(os.path.join(workdir, a.target), "rb") as f:
        data = f.read()
    assert data == "id|tituloPincipal|z\ntt1|Crème|x\n\n".encode("utf-8") and a.bytes == len(data)
    b = manifest["/in/b/movies_2.csv"]
    with open(os.path.join(workdir, b.target), "rb") as f:
        assert f.read() == b"id,comma,file\r\n"


def test_failed_copy_is_reported(spark, workdir):
    blocker = os.path.join(workdir, "RAW")
    with open(blocker, "w") as f:
        f.write("a file where a folder must go")
    lines = spark.createDataFrame([("/in/movies_1.csv", 1, "h")], "source_file string, line_no bigint, line string")
    row = landing.land_credit_files(lines, workdir, 2025, 9, 3).first()
    assert row.status == "failed" and row.error


def test_feed_pages_latest_request_wins(spark, workdir):
    t = dt.datetime(2025, 9, 3, 1, 0, 0)
    rows = [
        ("filmes_populares", 1, t, 200, '{"page": 1, "v": "old"}'),
        ("filmes_populares", 1, t + dt.timedelta(hours=5), 200, '{"page": 1, "v": "new"}'),
        ("filmes_populares", 1, t + dt.timedelta(hours=5), 200, '{"page": 1, "v": "new"}'),
        ("filmes_populares", 2, t, 401, '{"status_code": 7}'),
        ("filmes_populares", 3, t + dt.timedelta(days=1), 200, '{"page": 3, "results": [ trunc'),
        ("filmes_em_cartaz", 1, t, 200, ""),
    ]
    log = spark.createDataFrame(rows, "resource string, page int, requested_at timestamp, status int, body string")
    manifest = {r.target: r for r in landing.land_feed_pages(log, workdir).collect()}
    refused = manifest.pop(None)
    assert (refused.page, refused.status, refused.error) == (2, "refused", "HTTP status 401")
    assert set(manifest) == {"RAW/TMDB/JSON/2025/9/3/filmes_populares_1.json", "RAW/TMDB/JSON/2025/9/4/filmes_populares_3.json"}
    with open(os.path.join(workdir, "RAW/TMDB/JSON/2025/9/3/filmes_populares_1.json"), encoding="utf-8") as f:
        assert f.read() == '{"page": 1, "v": "new"}'
    assert [r.page for r in landing.failed_requests(log).collect()] == [2]


def test_land_files_copies_bytes(spark, workdir):
    src = os.path.join(workdir, "in")
    os.makedirs(src)
    os.makedirs(os.path.join(src, "again"))
    payloads = {"again/movies.csv": b"another file of this name", "movies.csv": "id|tituloPincipal\ntt1|Crème\n".encode("utf-8"), "series.csv": b"", "big.csv": os.urandom(50_000)}
    for name, data in payloads.items():
        with open(os.path.join(src, name), "wb") as f:
            f.write(data)
    out = os.path.join(workdir, "lake")
    manifest = {r.target: r for r in landing.land_files(spark, src, out, "Local/CSV/Movies", 2025, 9, 3, pattern="*.csv", chunk=4096).collect()}
    assert set(manifest) == {f"RAW/Local/CSV/Movies/2025/9/3/{n}" for n in payloads}
    for name, data in payloads.items():
        row = manifest[f"RAW/Local/CSV/Movies/2025/9/3/{name}"]
        assert row.status == "ok" and row.bytes == len(data)
        with open(os.path.join(out, row.target), "rb") as f:
            assert f.read() == data
