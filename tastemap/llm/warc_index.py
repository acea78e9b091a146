"""WARC archives with a two-level capture index.

Records are written as separate gzip members.  Their index lines, sorted by
reversed host and path, lie in compressed blocks; a sparse directory keeps the
first key of each block.  A lookup searches the directory, reads one block,
searches it and reads the record's byte range.
"""

from __future__ import annotations

import bisect
import gzip
import hashlib
import json
import re
import uuid
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap import session as S
from tastemap.llm.common import stored

#: Index lines in a block, and the most blocks a directory lists: larger indexes get larger blocks.
BLOCK_LINES, MAX_BLOCKS = 3000, 200_000
#: Payloads from this size on are stored once; later copies become revisit records.
REVISIT_BYTES = 100
PLACE = "file string, offset bigint, length bigint"


def url_key(url: str | None) -> str:
    """Sort key of a URL: host reversed, then path and query, as in ``org,example)/a?b``."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")
    except ValueError:  # not a URL, but still a key
        return f"){url}"


def _open(folder: str):
    """File system and path of a shared folder, for use inside tasks."""
    local = re.sub(r"^file:/+", "/", folder)
    return fs.FileSystem.from_uri(local)


def _record(page_id: int, url: str | None, html: bytes, digest: str, refers_to: int | None) -> bytes:
    payload = b"" if refers_to is not None else html
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:capture:{page_id}>",
        f"WARC-Target-URI: {json.dumps(url or '')[1:-1]}", f"WARC-Payload-Digest: sha256:{digest}", f"X-Payload-Length: {len(html)}",
        *([f"WARC-Refers-To: <urn:capture:{refers_to}>"] if refers_to is not None else []), "Content-Type: text/html", f"Content-Length: {len(payload)}",
    ]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n", 4)


def read_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one compressed record."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[: int(headers["Content-Length"])]


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one record per row; returns (urlkey, page, file, offset, length).

    The returned table names finished files only; what a lost task left is never read.
    A null payload is empty.
    """
    spark = pages.sparkSession
    S.ship_package(spark)
    html = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    marks = stored(rows.select("page", "digest", F.length("html").alias("n")).where(f"n >= {REVISIT_BYTES}"), "payloads")
    first = marks.groupBy("digest").agg(F.min("page").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1")
    revisits = stored(marks.join(first, "digest").where("page <> refers_to").select("page", "refers_to"), "revisits")

    def write(batches):
        store, path = _open(folder)
        store.create_dir(path)
        name, offset, out = f"{path}/{uuid.uuid4().hex}.warc.gz", 0, None
        for whole in batches:
            for lo in range(0, whole.num_rows, 200):
                places = []
                out = out or store.open_output_stream(name, compression=None)
                for r in whole.slice(lo, 200).to_pylist():
                    data = _record(r["page"], r["url"], r["html"], r["digest"], r["refers_to"])
                    out.write(data)
                    places.append({"urlkey": url_key(r["url"]), "page": r["page"], "file": name, "offset": offset, "length": len(data)})
                    offset += len(data)
                yield pa.RecordBatch.from_pylist(places)
        if out:
            out.close()

    return stored(rows.join(revisits, "page", "left").mapInArrow(write, f"urlkey string, page bigint, {PLACE}"), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures into compressed blocks; returns the directory (urlkey, page, file, offset, length)."""
    count = captures.count()
    lines = max(BLOCK_LINES, -(-2 * count // MAX_BLOCKS))

    def write(batches):
        store, path = _open(folder)
        store.create_dir(path)
        name, offset, out, waiting, directory = f"{path}/{uuid.uuid4().hex}.idx.gz", 0, None, [], []

        def block():
            nonlocal offset, out
            out = out or store.open_output_stream(name, compression=None)
            data = gzip.compress(json.dumps(waiting).encode(), 4)
            out.write(data)
            directory.append({"urlkey": waiting[0][0], "page": waiting[0][1], "file": name, "offset": offset, "length": len(data)})
            offset += len(data)

        for batch in batches:
            for r in batch.to_pylist():
                waiting.append([r["urlkey"], r["page"], r["file"], r["offset"], r["length"]])
                if len(waiting) == lines:
                    block()
                    waiting = []
        if waiting:
            block()
        if out:
            out.close()
            yield pa.RecordBatch.from_pylist(directory)

    parts = max(1, count // (20 * lines))
    ordered = captures.repartitionByRange(int(parts), "urlkey", "page").sortWithinPartitions("urlkey", "page")
    return stored(ordered.mapInArrow(write, f"urlkey string, page bigint, {PLACE}"), "directory")


def look_up(keys: DataFrame, directory: DataFrame) -> DataFrame:
    """Find captures (urlkey, page) through the index: binary search, one block read, binary search."""
    spark = keys.sparkSession
    blocks = sorted(map(tuple, directory.collect()))
    shared = spark.sparkContext.broadcast(blocks)

    def place(batches):
        starts = [b[:2] for b in shared.value]
        for batch in batches:
            found = [bisect.bisect_right(starts, k) - 1 for k in zip(batch.column("urlkey").to_pylist(), batch.column("page").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_pydict({"block": pa.array(found, pa.int64()), "urlkey": batch.column("urlkey"), "page": batch.column("page")})

    def search(batches):
        now, lines = None, []
        for batch in batches:
            found = []
            for r in batch.to_pylist():
                if r["block"] < 0:
                    continue
                if r["block"] != now:
                    now = r["block"]
                    _, _, name, offset, length = shared.value[now]
                    with _open(name)[0].open_input_file(_open(name)[1]) as f:
                        lines = [(tuple(x[:2]), x[2:]) for x in json.loads(gzip.decompress(f.read_at(length, offset)))]
                at = bisect.bisect_left(lines, (r["urlkey"], r["page"]), key=lambda x: x[0])
                if at < len(lines) and lines[at][0] == (r["urlkey"], r["page"]):
                    found.append(dict(zip(("file", "offset", "length"), lines[at][1], strict=True)))
            if found:
                yield pa.RecordBatch.from_pylist(found)

    placed = keys.mapInArrow(place, "block bigint, urlkey string, page bigint")
    return placed.repartitionByRange("block", "page").sortWithinPartitions("block").mapInArrow(search, PLACE)


def read_captures(places: DataFrame) -> DataFrame:
    """Read records by byte range, file by file: page_id, payload_bytes, payload_digest, record_type, refers_to, url."""
    def read(batches):
        name, f = None, None
        for whole in batches:
            for lo in range(0, whole.num_rows, 500):
                rows = []
                for r in whole.slice(lo, 500).to_pylist():
                    if r["file"] != name:
                        if f:
                            f.close()
                        name = r["file"]
                        store, path = _open(name)
                        f = store.open_input_file(path)
                    head, payload = read_record(f.read_at(r["length"], r["offset"]))
                    revisit = head["WARC-Type"] == "revisit"
                    page = lambda field, head=head: int(head[field].rsplit(":", 1)[1].rstrip(">"))
                    rows.append({
                        "page_id": page("WARC-Record-ID"), "payload_bytes": int(head["X-Payload-Length"]) if revisit else len(payload),
                        "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha256:") if revisit else hashlib.sha256(payload).hexdigest(),
                        "record_type": head["WARC-Type"], "refers_to": page("WARC-Refers-To") if revisit else None, "url": json.loads(f'"{head["WARC-Target-URI"]}"'),
                    })
                columns = {k: [r[k] for r in rows] for k in rows[0]}
                columns["refers_to"] = pa.array(columns["refers_to"], pa.int64())
                yield pa.RecordBatch.from_pydict(columns)
        if f:
            f.close()

    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, url string"
    return places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, schema)


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive and index all pages, then fetch every one of them through the index."""
    captures = write_archives(pages, S.fresh_dir(spark, "warc"))
    directory = write_index(captures, S.fresh_dir(spark, "warc-index"))
    return read_captures(look_up(captures.select("urlkey", "page"), directory))
