"""Land files in the RAW zone under a dated prefix and report what was landed.

Both jobs write from the executors, never through the driver:

* :func:`land_credit_files` rebuilds each CSV file from its lines (hash-partitioned by file, sorted by line
  number within the partition) and streams it to ``RAW/Local/CSV/Movies/{y}/{m}/{d}/{name}``; the bytes are
  the lines in order, each followed by a newline, in UTF-8.
* :func:`land_feed_pages` writes each winning API response body to
  ``RAW/TMDB/JSON/{y}/{m}/{d}/{resource}_{page}.json`` (a same-day rerun reuses the name; the latest request
  wins).

Every file is written to a temporary name and then moved into place, so a retried task (for example after an
executor is lost) rewrites the same target and a reader never sees half a file. A failed copy is reported in
the manifest with its error and does not stop the others. The manifest itself is written as a Parquet table
next to the landed files and read back.
"""

from __future__ import annotations

import fnmatch
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakekit.functions.typing import utc_day
from lakekit.sources.fs import filesystem, qualified
from pyarrow import fs

# Functions of this module run inside Python workers; ship them by value so executors need no copy of the
# package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CREDIT_MANIFEST = "source string, target string, bytes bigint, status string, error string"
PAGE_MANIFEST = "target string, resource string, page int, requested_at timestamp, bytes bigint, status string, error string"


def _filesystem(root: str):
    return filesystem(root)


def put_file(filesystem, base: str, target: str, chunks) -> int:
    """Write byte chunks to ``base/target`` through a temporary name; return the byte count."""
    final = f"{base}/{target}"
    folder = final.rsplit("/", 1)[0]
    filesystem.create_dir(folder, recursive=True)
    temp = f"{folder}/.landing-{uuid.uuid4().hex}"
    size = 0
    with filesystem.open_output_stream(temp) as out:
        for chunk in chunks:
            out.write(chunk)
            size += len(chunk)
    filesystem.move(temp, final)
    return size


class _StreamedFile:
    """One landed file being written line by line to a temporary name, moved into place on close."""

    def __init__(self, filesystem, base: str, target: str):
        self.final = f"{base}/{target}"
        folder = self.final.rsplit("/", 1)[0]
        self.temp = f"{folder}/.landing-{uuid.uuid4().hex}"
        self.size = 0
        self.error = None
        self.filesystem = filesystem
        try:
            filesystem.create_dir(folder, recursive=True)
            self.out = filesystem.open_output_stream(self.temp)
        except Exception as exc:  # reported in the manifest
            self.out, self.error = None, exc

    def write(self, data: bytes) -> None:
        self.size += len(data)
        if self.out is None:
            return
        try:
            self.out.write(data)
        except Exception as exc:  # reported in the manifest; the rest of this file is skipped
            self.error = exc
            self.out.close()
            self.out = None

    def close(self) -> None:
        if self.out is not None:
            try:
                self.out.close()
                self.filesystem.move(self.temp, self.final)
            except Exception as exc:  # reported in the manifest
                self.error = exc


def _credit_writer(root: str, prefix: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _filesystem(root)
        out = {"source": [], "target": [], "bytes": [], "status": [], "error": []}
        current: list = [None, None]  # source file, open _StreamedFile

        def finish():
            source, f = current
            if source is None:
                return
            f.close()
            out["source"].append(source)
            out["target"].append(f.final[len(base) + 1:])
            out["bytes"].append(f.size)
            out["status"].append("ok" if f.error is None else "failed")
            out["error"].append(None if f.error is None else f"{type(f.error).__name__}: {f.error}")

        for batch in batches:
            cols = batch.to_pydict()
            for source, line in zip(cols["source_file"], cols["line"]):
                if source != current[0]:
                    finish()
                    current[0] = source
                    current[1] = _StreamedFile(filesystem, base, f"{prefix}/{source.rsplit('/', 1)[-1]}")
                current[1].write((line + "\n").encode("utf-8"))
        finish()
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("source", pa.string()), ("target", pa.string()), ("bytes", pa.int64()),
            ("status", pa.string()), ("error", pa.string()),
        ]))

    return write


def land_credit_files(lines: DataFrame, root: str, year: int, month: int, day: int,
                      partitions: int | None = None) -> DataFrame:
    """Copy every CSV file, given as its lines, byte for byte under the dated Movies prefix of ``root``.

    Returns the manifest: ``source``, ``target`` (relative to ``root``), ``bytes``, ``status`` (``ok`` or
    ``failed``) and ``error``.
    """
    spark = lines.sparkSession
    prefix = f"RAW/Local/CSV/Movies/{int(year)}/{int(month)}/{int(day)}"
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        lines.select("source_file", "line_no", "line")
        .dropDuplicates(["source_file", "line_no"])
        .repartition(n, "source_file")
        .sortWithinPartitions("source_file", "line_no")
    )
    root = qualified(lines.sparkSession, root)
    manifest = ordered.mapInArrow(_credit_writer(root, prefix), CREDIT_MANIFEST)
    path = f"{root.rstrip('/')}/_manifests/credit_files-{uuid.uuid4().hex[:12]}"
    manifest.write.parquet(path)
    return spark.read.parquet(path)


def _page_writer(root: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = _filesystem(root)
        for batch in batches:
            cols = batch.to_pydict()
            sizes, status, errors = [], [], []
            for target, body in zip(cols["target"], cols["body"]):
                data = body.encode("utf-8")
                try:
                    put_file(filesystem, base, target, [data])
                    status.append("ok")
                    errors.append(None)
                except Exception as exc:  # reported in the manifest, the other pages continue
                    status.append("failed")
                    errors.append(f"{type(exc).__name__}: {exc}")
                sizes.append(len(data))
            yield pa.RecordBatch.from_pydict({
                "target": cols["target"], "resource": cols["resource"], "page": cols["page"],
                "requested_at": cols["requested_at"], "bytes": sizes, "status": status, "error": errors,
            }, schema=pa.schema([
                ("target", pa.string()), ("resource", pa.string()), ("page", pa.int32()),
                ("requested_at", batch.schema.field("requested_at").type), ("bytes", pa.int64()),
                ("status", pa.string()), ("error", pa.string()),
            ]))

    return write


def page_targets(responses: DataFrame) -> DataFrame:
    """The winning response per landing path: latest ``requested_at``, ties by greatest body.

    Only status-200 responses with a non-empty body land; identical logged rows count once.
    """
    day = utc_day("requested_at")
    target = F.format_string(
        "RAW/TMDB/JSON/%d/%d/%d/%s_%d.json", F.year(day), F.month(day), F.dayofmonth(day), F.col("resource"), F.col("page")
    )
    ok = responses.where((F.col("status") == 200) & (F.length("body") > 0))
    return ok.select(target.alias("target"), "resource", "page", "requested_at", "body").groupBy("target").agg(
        F.max(F.struct("requested_at", "body", "resource", "page")).alias("w")
    ).select("target", "w.resource", "w.page", "w.requested_at", "w.body")


def failed_requests(responses: DataFrame) -> DataFrame:
    """Responses that did not land because their status is not 200, with their page."""
    return responses.where(F.col("status") != 200).select("resource", "page", "requested_at", "status").distinct()


def land_feed_pages(responses: DataFrame, root: str) -> DataFrame:
    """Write each winning response body unchanged as its own dated JSON file under ``root``.

    Returns the manifest: ``target`` (relative to ``root``), ``resource``, ``page``, ``requested_at``,
    ``bytes`` (UTF-8 length of the body), ``status`` (``ok`` or ``failed``) and ``error``. Responses that the API
    answered with another HTTP status than 200 are listed too, as ``refused`` and without a target.
    """
    spark = responses.sparkSession
    root = qualified(responses.sparkSession, root)
    refused = failed_requests(responses).select(
        F.lit(None).cast("string").alias("target"), "resource", "page", "requested_at", F.lit(0).cast("bigint").alias("bytes"),
        F.lit("refused").alias("status"), F.format_string("HTTP status %d", "status").alias("error"))
    manifest = page_targets(responses).mapInArrow(_page_writer(root), PAGE_MANIFEST).unionByName(refused)
    path = f"{root.rstrip('/')}/_manifests/feed_pages-{uuid.uuid4().hex[:12]}"
    manifest.write.parquet(path)
    return spark.read.parquet(path)


def _file_copier(root: str, source_base: str, prefix: str, chunk: int):
    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_fs, base = _filesystem(root)
        for batch in batches:
            cols = batch.to_pydict()
            targets, sizes, status, errors = [], [], [], []
            for path, length in zip(cols["path"], cols["length"]):
                source_fs, source_path = filesystem(path)
                target = f"{prefix}/{source_path[len(source_base):].lstrip('/')}"
                out = _StreamedFile(target_fs, base, target)
                try:
                    with source_fs.open_input_stream(source_path) as src:
                        while True:
                            data = src.read(chunk)
                            if not data:
                                break
                            out.write(data)
                except Exception as exc:  # reported in the manifest, the other files continue
                    out.error = out.error or exc
                out.close()
                targets.append(target)
                sizes.append(out.size)
                status.append("ok" if out.error is None and out.size == length else "failed")
                errors.append(None if out.error is None else f"{type(out.error).__name__}: {out.error}")
            yield pa.RecordBatch.from_pydict(
                {"source": cols["path"], "target": targets, "bytes": sizes, "status": status, "error": errors},
                schema=pa.schema([("source", pa.string()), ("target", pa.string()), ("bytes", pa.int64()),
                                  ("status", pa.string()), ("error", pa.string())]),
            )

    return copy


def land_files(spark, source_dir: str, root: str, dataset: str, year: int, month: int, day: int,
               pattern: str = "*", chunk: int = 8 << 20) -> DataFrame:
    """Copy the files under ``source_dir`` whose names match ``pattern`` unchanged to ``RAW/{dataset}/{y}/{m}/{d}/``.

    Files in sub-folders keep them below the dated folder. The files are listed from storage metadata (empty files included, which Spark's file scans would skip),
    spread over tasks, and each executor streams its files in ``chunk``-sized pieces; no file content passes
    through the driver. Returns the manifest (``source``, ``target``, ``bytes``, ``status``, ``error``).
    """
    source_dir, root = qualified(spark, source_dir), qualified(spark, root)
    source_fs, base = filesystem(source_dir)
    infos = source_fs.get_file_info(fs.FileSelector(base, recursive=True))
    listed = [
        (_as_uri(source_dir, base, i.path), i.size)
        for i in infos
        if i.type == fs.FileType.File and fnmatch.fnmatch(i.base_name, pattern)
    ]
    prefix = f"RAW/{dataset}/{int(year)}/{int(month)}/{int(day)}"
    parts = max(1, min(len(listed), int(spark.conf.get("spark.sql.shuffle.partitions"))))
    listing = spark.createDataFrame(listed, "path string, length bigint").repartition(parts)
    manifest = listing.mapInArrow(_file_copier(root, base, prefix, chunk), CREDIT_MANIFEST)
    path = f"{root.rstrip('/')}/_manifests/files-{uuid.uuid4().hex[:12]}"
    manifest.write.parquet(path)
    return spark.read.parquet(path)


def _as_uri(source_dir: str, base: str, path: str) -> str:
    """A listed path in the form of ``source_dir``: plain for local folders, with scheme and host otherwise."""
    if "://" not in source_dir:
        return path
    head, stripped = source_dir.rstrip("/"), base.rstrip("/")
    if stripped and head.endswith(stripped):
        return head[: len(head) - len(stripped)] + path
    return source_dir.split("://", 1)[0] + "://" + path.lstrip("/")
