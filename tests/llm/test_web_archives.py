"""Pages come back from archives, and from archives with damage that the tests do on purpose."""

from __future__ import annotations

import gzip
import hashlib
import random
from pathlib import Path

from ridelens.llm.web_archives import archive_paths, read_archives, record, write_archives

SCHEMA = "page_id long, url string, html string, digest string"


def test_round_trip_with_revisits(spark, scratch):
    long, short = "<p>a page that others repeat, é</p>" * 5, "<p>short</p>"
    rows = [(i, f"http://a.example/{i} x", t, "x") for i, t in enumerate([long, short, long, short, None, "", "z" * 100, "z" * 99, "y" * 100] + [long] * 300, 3)]
    rows += [(3, None, long, None), (None, None, "y" * 100, None), (None, None, "only here" * 20, None)]
    write_archives(spark.createDataFrame(rows, SCHEMA).repartition(7), f"file://{scratch}/a")
    found = read_archives(archive_paths(spark, f"file://{scratch}/a")).collect()
    assert {r.problem for r in found} == {None}
    got = sorted((r.id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload) for r in found)
    smallest = {}
    for i, _, text, _ in rows:
        if i is not None:
            smallest[text] = min(i, smallest.get(text, i))
    want = []
    for i, _, text, _ in rows:
        data = (text or "").encode()
        first = smallest.get(text) if len(data) >= 100 else i
        again = first is not None and first != i
        want.append(("" if i is None else str(i), len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", str(first) if again else None, None if again else data))
    assert got == sorted(want)


def test_empty_table(spark, scratch):
    write_archives(spark.createDataFrame([], SCHEMA), f"file://{scratch}/a")
    assert read_archives(archive_paths(spark, f"file://{scratch}/a")).count() == 0


def members(count: int) -> list[bytes]:
    rng = random.Random(2)
    out = []
    for i in range(count):
        payload = rng.randbytes(rng.choice([0, 50, 5000, 200_000]))
        out.append(record("response", str(i), payload, size=len(payload), digest=hashlib.sha256(payload).hexdigest(), date="2024-01-01T00:00:00Z"))
    return out


def read(spark, scratch, parts: list[bytes]):
    Path(f"{scratch}/one.warc.gz").write_bytes(b"".join(parts))
    rows = read_archives(spark.createDataFrame([(f"file://{scratch}/one.warc.gz",)], "path string")).orderBy("at").collect()
    at = 0
    for r in rows:  # records and gaps account for every byte
        assert r["at"] == at
        at += r.length
    assert at == sum(map(len, parts))
    return [r.problem or r.id for r in rows]


def test_later_records_are_recovered(spark, scratch):
    parts = members(12)
    assert read(spark, scratch, parts) == [str(i) for i in range(12)]
    damaged = list(parts)
    damaged[2] = bytes([damaged[2][0] ^ 1]) + damaged[2][1:]  # no member starts
    damaged[4] = damaged[4][:-6] + b"\0\0" + damaged[4][-4:]  # checksum
    damaged[6] = damaged[6][: len(damaged[6]) // 2]  # cut off
    damaged[8] = b"junk between records" + damaged[8]
    damaged[9] = gzip.decompress(damaged[9])  # plain records are read too
    damaged[11] = damaged[11][:-3]
    assert read(spark, scratch, damaged) == [
        "0", "1", "no record starts here", "3", "member fails its check", "5", "member fails its check", "7", "no record starts here", "8", "9", "10", "member is cut off",
    ]


def test_plain_records_with_damage(spark, scratch):
    parts = [gzip.decompress(p) for p in members(6)]
    parts[1] = parts[1].replace(b"Content-Length: ", b"Content-Length: 9", 1)
    parts[3] = parts[3].replace(b"WARC-Payload-Digest: sha256:", b"WARC-Payload-Digest: sha256:0", 1)
    parts[4] = parts[4].replace(b"WARC/1.1", b"WARC/x.1", 1)
    found = read(spark, scratch, parts)
    assert found == ["0", "record has another length than it says", "2", "payload has another digest than the record says", "5"]
    assert read(spark, scratch, []) == []
