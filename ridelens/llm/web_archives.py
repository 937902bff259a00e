"""Web archives (WARC): write pages, and read archives also where they are damaged.

Each record is a gzip member of its own, as is usual for archives. A page that repeats
another one's payload becomes a revisit record, which names the first page and has no
payload itself.

The reader checks each record: the member's own checksum, the version line, the lengths
and the payload's digest. Where a check fails, it searches for the next member or version
line that starts a sound record, goes on from there and returns the skipped bytes as a
gap with the reason. Plain records are read as well as compressed ones.
"""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators.relational import attach_salted, hot_keys

VERSION, MEMBER = b"WARC/1.", b"\x1f\x8b\x08"
NAME = "urn:record:"
READ = 1 << 20
#: Bytes of payload that are returned in one batch at most, but for one record.
BATCH = 8 << 20
RECORDS = (
    "path string, at long, length long, problem string, record_type string, id string, url string, date string, "
    "payload_bytes long, payload_digest string, refers_to string, payload binary"
)
FIELDS = pa.schema(
    [(name.split()[0], {"long": pa.int64(), "binary": pa.binary()}.get(name.split()[1], pa.string())) for name in RECORDS.split(", ")]
)
log = logging.getLogger(__name__)


def record(kind: str, name: str, payload: bytes, *, size: int, digest: str, date: str, url: str | None = None, refers_to: str | None = None) -> bytes:
    """One record as its own gzip member. ``size`` and ``digest`` are those of the full payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{NAME}{quote(name, safe='')}>",
        "WARC-Target-URI": url and quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": refers_to and f"<{NAME}{quote(refers_to, safe='')}>",
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(payload),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + http + payload + b"\r\n\r\n") + packer.flush()


def write_archives(
    pages: DataFrame, folder: str, *, least_bytes: int = 100, date: str | None = None,
    id_column: str = "page_id", url_column: str = "url", payload_column: str = "html",
) -> None:
    """Write a record for each page to archives in ``folder``, which all executors must share.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the smallest id is
    a response and the others revisit it; all others are responses. The payload is the page's
    text in UTF-8, a null text being an empty one. Rows that repeat the smallest id are all
    responses. A page without an id revisits one that has one. A null url is left out. An
    empty table gives an empty manifest. Other columns are ignored.

    The manifest, a Parquet table beside the archives, names those that count, so a task that is
    run again does no harm.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    # Few payloads recur, so this table is small; a payload that very many pages share is dealt to many tasks.
    some = rows.where(F.octet_length("payload") >= least_bytes)
    first = some.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("count")).where("count > 1 and first is not null")
    told = attach_salted(rows, first, "digest", "digest", ["first"], hot_keys(some, "digest"), how="left", salt_by="id")
    told = told.select(F.col("id").cast("string"), "url", "payload", "digest", F.when(~F.col("first").eqNullSafe(F.col("id")), F.col("first")).cast("string").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder.rstrip('/')}/pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
        out, count = None, 0
        for batch in batches:
            for name, url, body, digest, refers_to in zip(*(batch.column(i) for i in range(5)), strict=True):
                if out is None:
                    system, place = fs.FileSystem.from_uri(path)
                    system.create_dir(place.rpartition("/")[0], recursive=True)
                    out = system.open_output_stream(place, compression=None)
                body, other = body.as_py(), refers_to.as_py()
                kind, kept = ("response", body) if other is None else ("revisit", b"")
                out.write(record(kind, name.as_py() or "", kept, size=len(body), digest=digest.as_py(), date=date, url=url.as_py(), refers_to=other))
                count += 1
        if out:
            out.close()
            yield pa.record_batch({"path": [path], "records": [count]})

    told.mapInArrow(write, "path string, records long").write.parquet(f"{folder.rstrip('/')}/manifest")


class Damaged(ValueError):
    """The bytes at a place are not a sound record."""


class Window:
    """Bytes of a file from a moving place on; only what is asked for is held."""

    def __init__(self, file):
        self.file, self.start, self.data = file, 0, b""

    def at(self, place: int, size: int) -> bytes:
        """Up to ``size`` bytes from ``place`` on; fewer at the end of the file."""
        if not self.start <= place <= self.start + len(self.data):
            self.start, self.data = place, b""
        if place + size > self.start + len(self.data):
            self.data = self.data[place - self.start :]
            self.start = place
            self.data += self.file.read_at(max(READ, size - len(self.data)), place + len(self.data))
        return self.data[place - self.start : place - self.start + size]

    def find(self, place: int) -> int | None:
        """The next place that looks like the start of a member or of a plain record."""
        while part := self.at(place, READ):
            found = re.search(re.escape(MEMBER) + b"|" + re.escape(VERSION), part)
            if found:
                return place + found.start()
            if len(part) < READ:
                return None
            place += len(part) - len(VERSION) + 1
        return None


def _unpacked(window: Window, place: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``place``, and its length in the file."""
    unpacker, out, at = zlib.decompressobj(31), [], place
    try:
        while not unpacker.eof:
            part = window.at(at, READ // 16)
            if not part:
                raise Damaged("member is cut off")
            out.append(unpacker.decompress(part))
            at += len(part)
            if len(out) == 1 and not out[0].startswith(VERSION[: len(out[0])]):
                raise Damaged("member holds no record")
    except zlib.error as e:
        raise Damaged("member fails its check") from e
    return b"".join(out), at - len(unpacker.unused_data) - place


def _plain(window: Window, place: int) -> tuple[bytes, int]:
    """The plain record at ``place``; its length follows from its head."""
    size = 1 << 16
    while b"\r\n\r\n" not in (part := window.at(place, size)):
        if len(part) < size or size > READ:
            raise Damaged("head has no end")
        size *= 4
    length = re.search(rb"(?i)\r\ncontent-length: *(\d{1,15})\r\n", part[: part.index(b"\r\n\r\n") + 2])
    if not length:
        raise Damaged("head has no length")
    size = part.index(b"\r\n\r\n") + 4 + int(length[1]) + 4
    if window.at(place + size - 4, 4) != b"\r\n\r\n":  # before as much as a wrong length says is read
        raise Damaged("record has another length than it says")
    return window.at(place, size), size


def _parsed(data: bytes) -> dict:
    """The fields of a record, once all its checks hold."""
    head, found, block = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    if not head.startswith(VERSION) or not found or not fields.get("content-length", "").isdigit():
        raise Damaged("head is not that of a record")
    if len(block) != int(fields["content-length"]) + 4 or not block.endswith(b"\r\n\r\n"):
        raise Damaged("record has another length than it says")
    payload = block[:-4]
    size = None
    if "application/http" in fields.get("content-type", ""):
        http, _, payload = payload.partition(b"\r\n\r\n")
        told = re.search(rb"(?i)\r\ncontent-length: *(\d{1,15})", http)
        size = int(told[1]) if told else None
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest", "")
    if kind != "revisit":
        size = len(payload)
        own = hashlib.sha256(payload).hexdigest()
        if digest.startswith("sha256:") and digest != f"sha256:{own}":
            raise Damaged("payload has another digest than the record says")
        digest = f"sha256:{own}"
    name = lambda key: unquote(fields[key].strip("<>").removeprefix(NAME)) if key in fields else None
    return {
        "record_type": kind, "id": name("warc-record-id"), "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"), "payload_bytes": size,
        "payload_digest": digest.removeprefix("sha256:") or None, "refers_to": name("warc-refers-to"), "payload": None if kind == "revisit" else payload,
    }


def salvaged(file, size: int) -> Iterator[dict]:
    """All sound records of an open file, and the gaps between them (rows with a ``problem``)."""
    window, place, gap, problem = Window(file), 0, None, None
    while place < size:
        try:
            start = window.at(place, len(VERSION))
            if start.startswith(MEMBER):
                data, length = _unpacked(window, place)
            elif start == VERSION:
                data, length = _plain(window, place)
            else:
                raise Damaged("no record starts here")
            row = {"at": place, "length": length, **_parsed(data)}
        except Damaged as e:
            if gap is None:
                gap, problem = place, str(e)
            place = window.find(place + 1)
            if place is None:
                break
            continue
        if gap is not None:
            yield {"at": gap, "length": place - gap, "problem": problem}
            gap = None
        yield row
        place += length
    if gap is not None:
        yield {"at": gap, "length": size - gap, "problem": problem}


def read_archives(paths: DataFrame) -> DataFrame:
    """All records of the archives named in column ``path``, damaged ones being passed over.

    Returns for each record its place in the file, its type, id, url and date, size and digest of
    the full payload (hexadecimal), what it ``refers_to``, and the ``payload`` (null for revisits).
    A row with a ``problem`` is a quarantined gap instead: the bytes from ``at`` on, ``length`` of
    them, hold no sound record. Gaps are also logged by the tasks.

    A task reads one archive at a time and holds one record. An empty file has no rows. A
    record in the payload of a damaged plain record may be taken for one of the archive.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    for row in salvaged(file, file.size()):
                        if "problem" in row:
                            log.warning("%s: %d bytes from %d on are quarantined: %s", path, row["length"], row["at"], row["problem"])
                        rows.append({"path": path, **row})
                        held += len(row.get("payload") or b"")
                        if held > BATCH or len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, FIELDS)
                            rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, FIELDS)

    count = max(1, paths.count())
    return paths.select("path").repartition(min(count, 100_000), "path").mapInArrow(read, RECORDS)


def archive_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The archives that ``write_archives`` has written to ``folder``."""
    return spark.read.schema("path string, records long").parquet(f"{folder.rstrip('/')}/manifest").select("path")
