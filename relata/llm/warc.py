"""Web pages as sharded WARC archives, written the same way on every run, and read back.

Pages are cut into ranges of ids of about equal size, and each task writes
one range in order, starting a new file when the compressed size is reached.
Headers and digests are made anew from the payload. A file gets its final
name only once it is complete, and readers open only files in the manifest,
which is written last; a task that is repeated writes the same bytes under
the same names.

Of equal payloads the page with the smallest id holds the response and the
others revisit it.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relata.session import spread

SHARD_BYTES = 32 << 20
FILE_BYTES = 16 << 20
REVISIT_BYTES = 100
DATE = "2024-01-01T00:00:00Z"
_CELLS = 1 << 12
_PARTS = 1 << 6  # of a cell that is too heavy
MANIFEST = "file string, records long, bytes long, sha256 string"
RECORDS = "id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri)) if ":" in uri else (fs.LocalFileSystem(), uri)


def range_cuts(rows: DataFrame, key: str, weight: Column, most: int) -> list[int]:
    """Ascending keys at which ranges of at most about ``most`` weight begin, the first range aside.

    Weights are summed over equal cells of the key's range. Cells that are too
    heavy are cut into cells again, all of them in one job, so outlying keys do no harm.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    ranges, parts, found = [] if low is None else [(low, high)], _CELLS, []
    while ranges:
        lows, highs = np.array(ranges, dtype=np.int64).T
        widths = np.array([max(1, -(-(end - start + 1) // parts)) for start, end in ranges], dtype=np.int64)

        def cell(keys: pa.Array) -> pa.Array:
            """The first key of each key's cell; null outside of the ranges."""
            known = keys.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            at = np.maximum(np.searchsorted(lows, known, side="right") - 1, 0)
            inside = (known >= lows[at]) & (known <= highs[at])
            return pa.array(np.where(inside, known - np.where(inside, known - lows[at], 0) % widths[at], 0), mask=~inside)

        cells = (rows.select(F.arrow_udf(cell, "long")(F.col(key).cast("long")).alias("cell"), weight.alias("weight"))
                 .filter("cell IS NOT NULL").groupBy("cell").agg(F.sum("weight")).orderBy("cell").collect())
        ranges = []
        for start, total in cells:
            at = int(np.searchsorted(lows, start, side="right")) - 1
            if total > most and widths[at] > 1:
                ranges.append((start, min(int(highs[at]), start + int(widths[at]) - 1)))
            else:
                found.append((start, total))
        parts = _PARTS
    cuts, held = [], 0
    for start, total in sorted(found):
        if held and held + total > most:
            cuts.append(start)
            held = 0
        held += total
    return cuts


def _record(kind: str, headers: dict[str, str], block: bytes) -> bytes:
    lines = [f"WARC-Type: {kind}", f"WARC-Date: {DATE}", *(f"{k}: {v}" for k, v in headers.items()),
             f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}", f"Content-Length: {len(block)}"]
    packed = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packed.compress(("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n") + packed.flush()


def _name(page: int | None) -> str:
    return f"<urn:page:{'' if page is None else page}>"


def _page(page: int | None, url: str | None, payload: bytes, revisits: dict[str, int]) -> bytes:
    """One page as a compressed record; a revisit has the response's HTTP headers but no payload.

    ``revisits`` maps the digests of payloads that another page holds to that page.
    """
    digest = hashlib.sha256(payload).hexdigest()
    refers_to = revisits.get(digest)
    headers = {"WARC-Record-ID": _name(page), "Content-Type": "application/http; msgtype=response",
               "WARC-Payload-Digest": f"sha256:{digest}"}
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    if refers_to is not None:
        headers |= {"WARC-Refers-To": _name(refers_to),
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return _record("response", headers, http + payload) if refers_to is None else _record("revisit", headers, http)


class _Files:
    """The files of one shard: each is written under a temporary name and renamed when complete."""

    def __init__(self, folder: str, shard: int, limit: int):
        self.system, self.folder = open_folder(folder)
        self.shard, self.limit, self.number, self.out, self.done = shard, limit, 0, None, []

    def add(self, record: bytes) -> None:
        if self.out and self.size + len(record) > self.limit:
            self.close()
        if not self.out:
            self.temporary = f"{self.folder}/.{uuid.uuid4().hex}.tmp"
            self.out, self.size, self.records, self.sha = self.system.open_output_stream(self.temporary, compression=None), 0, 0, hashlib.sha256()
            self._put(_record("warcinfo", {"WARC-Record-ID": f"<urn:file:{self.shard}-{self.number}>",
                                           "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
        self._put(record)
        self.records += 1

    def _put(self, record: bytes) -> None:
        self.out.write(record)
        self.sha.update(record)
        self.size += len(record)

    def close(self) -> None:
        if self.out:
            self.out.close()
            name = f"pages-{self.shard:06d}-{self.number:04d}.warc.gz"
            if self.system.get_file_info(f"{self.folder}/{name}").type == fs.FileType.File:
                self.system.delete_file(self.temporary)  # a repeated task: the same bytes are there already
            else:
                self.system.move(self.temporary, f"{self.folder}/{name}")
            self.done.append((name, self.records, self.size, self.sha.hexdigest()))
            self.out, self.number = None, self.number + 1


def _write(batches: Iterator[pa.RecordBatch], folder: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Write rows (shard, id, kind, url, html, digest, refers_to); a row of kind 0 says which page holds the digest's payload."""
    files, done, held, revisits = None, [], None, {}
    for batch in batches:
        for shard, page, kind, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
            if not files or files.shard != shard:
                if files:
                    files.close()
                    done += files.done
                files = _Files(folder, shard, limit)
            if page != held:
                held, revisits = page, {}
            if kind == 0:
                revisits[digest] = refers_to
            else:
                files.add(_page(page, url, (html or "").encode(), revisits))
    if files:
        files.close()
        done += files.done
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
        zip(*done) if done else [[]] * 4, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
        ["file", "records", "bytes", "sha256"])


def write_archives(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES,
                   revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write pages (page_id, url, html) below the new folder ``folder``; returns the manifest.

    Payloads of at least ``revisit_bytes`` that repeat become revisits. Null
    payloads count as empty, and a null url is left out. Rows without a
    page_id come first and are responses; rows that repeat a page_id are
    written each. An empty table gives an empty manifest.
    """
    system, path = open_folder(folder)
    system.create_dir(path)
    html = F.coalesce(F.col("html"), F.lit(""))
    cuts = np.array(range_cuts(pages, "page_id", F.octet_length(html) + 200, shard_bytes), dtype=np.int64)

    @F.arrow_udf("int")
    def shard(ids: pa.Array) -> pa.Array:
        keys = ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(cuts, keys, side="right").astype(np.int32))

    marks = pages.filter((F.octet_length(html) >= revisit_bytes) & F.col("page_id").isNotNull()).select(
        F.col("page_id").cast("long").alias("page_id"), F.sha2(html, 256).alias("digest"))
    first = marks.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = marks.join(first, "digest").filter("page_id != refers_to").select("page_id", "digest", "refers_to").distinct()
    text = pages.select(F.col("page_id").cast("long").alias("page_id"), F.lit(1).alias("kind"), F.col("url").cast("string"),
                        "html", F.lit(None).cast("long").alias("refers_to"))
    rows = text.unionByName(revisits.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    (rows.select(shard("page_id").alias("shard"), "page_id", "kind", "url", "html", "digest", "refers_to")
     .repartitionById(len(cuts) + 1, F.col("shard")).sortWithinPartitions("shard", "page_id", "kind", "url", "html")
     .mapInArrow(partial(_write, folder=folder, limit=file_bytes), MANIFEST)
     .write.parquet(f"{folder}/manifest"))
    return pages.sparkSession.read.parquet(f"{folder}/manifest")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an open archive, one compressed member at a time."""
    packed, member, unzip = b"", [], zlib.decompressobj(31)
    while packed or (packed := stream.read(1 << 20)):
        member.append(unzip.decompress(packed))
        packed = unzip.unused_data
        if unzip.eof:
            head, _, rest = b"".join(member).partition(b"\r\n\r\n")
            headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield headers, rest[:int(headers["Content-Length"])]
            member, unzip = [], zlib.decompressobj(31)
    if member:
        raise ValueError("the archive ends within a record")


def _id(name: str | None) -> int | None:
    digits = (name or "")[len("<urn:page:"):-1]
    return int(digits) if digits else None


def _read(batches: Iterator[pa.RecordBatch], folder: str, with_payload: bool) -> Iterator[pa.RecordBatch]:
    system, path = open_folder(folder)
    names = ["id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]

    def batch(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    for files in batches:
        for name in files.column(0).to_pylist():
            rows, size = [], 0
            with system.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for headers, block in read_records(stream):
                    if headers["WARC-Type"] not in ("response", "revisit"):
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
                    if headers["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                        raise ValueError(f"{name}: the payload of {headers['WARC-Record-ID']} does not match its digest")
                    rows.append((_id(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"],
                                 int(re.search(rb"Content-Length: (\d+)", http)[1]), digest,
                                 _id(headers.get("WARC-Refers-To")), payload if with_payload else None))
                    size += len(payload) + 200
                    if size > 1 << 23:
                        yield batch(rows)
                        rows, size = [], 0
            if rows:
                yield batch(rows)


def read_archives(manifest: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives that a manifest lists, payloads checked against their digests.

    payload_bytes and payload_digest describe the whole payload, also for
    revisits, which carry none themselves.
    """
    return (spread(manifest.select("file"))
            .mapInArrow(partial(_read, folder=folder, with_payload=with_payload), RECORDS))
