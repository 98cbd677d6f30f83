import gzip
import random

import pytest

from tripmart.llm import jobs, warc
from tripmart.session import new_workspace


def archive(n: int) -> tuple[list[bytes], list[bytes]]:
    payloads = [f"<p>page {i}</p>".encode() * (i + 1) for i in range(n)]
    return payloads, [warc.page_record(i, f"http://x/{i}", p, warc.sha256(p).hexdigest(), None, "2025-01-01T00:00:00Z") for i, p in enumerate(payloads)]


def found(data: bytes) -> tuple[dict[str, bytes], list[tuple[int, int]]]:
    rows = [*warc.read_records(data)]
    gaps = [(r.offset, r.length) for r in rows if r.kind == "gap"]
    return {r.headers["warc-target-uri"]: r.http()[1] for r in rows if r.kind == "record"}, gaps


def test_damaged_records_are_skipped_and_logged():
    """The damage is made here on purpose: flipped, lost and foreign bytes."""
    payloads, records = archive(8)
    flipped = bytearray(records[2])
    flipped[len(flipped) // 2] ^= 0xFF
    parts = [records[0], b"noise", records[1], bytes(flipped), records[3], records[4][:-20], records[5], gzip.decompress(records[6]), gzip.decompress(records[7])[:-9]]
    got, gaps = found(b"".join(parts))
    assert got == {f"http://x/{i}": payloads[i] for i in (0, 1, 3, 5, 6)}
    starts = [sum(map(len, parts[:i])) for i in range(len(parts))]
    assert gaps == [(starts[i], len(parts[i])) for i in (1, 3, 5, 8)]


def test_random_damage_loses_only_touched_records():
    rng = random.Random(2)
    payloads, records = archive(20)
    data = b"".join(records)
    for _ in range(60):
        at = rng.randrange(len(data))
        broken = bytearray(data)
        broken[at] ^= 1 + rng.randrange(255)
        touched = next(i for i in range(20) if sum(map(len, records[: i + 1])) > at)
        got, _ = found(bytes(broken))
        assert {u: p for u, p in got.items() if u != f"http://x/{touched}"} == {f"http://x/{i}": p for i, p in enumerate(payloads) if i != touched}


def test_pages_round_trip(spark):
    long, short = "<p>é</p>" * 30, "<p>short</p>"
    rows = [(5, "u", long), (3, None, long), (9, "a b\r\nc", long), (4, "u", short), (6, "u", short), (7, "u", None), (8, "u", ""), (3, "u", long), (None, "u", long), (None, "v", "x" * 200), (None, "v", "x" * 200)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = warc.read_archives(warc.write_archives(pages, new_workspace(spark, "warc"))).collect()
    assert {r.kind for r in got} == {"record"}
    expected = [
        (page, len((html or "").encode()), warc.sha256((html or "").encode()).hexdigest(), *(("revisit", 3) if html == long and page != 3 else ("response", None)))
        for page, _, html in rows
    ]
    key = lambda r: tuple(str(x) for x in r)
    assert sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got), key=key) == sorted(expected, key=key)
    assert warc.read_archives(warc.write_archives(pages.limit(0), new_workspace(spark, "warc"))).count() == 0


def test_a_damaged_archive_is_no_silent_loss(spark):
    found = spark.createDataFrame([("record", 1), ("record", 2)], "kind string, page_id int")
    assert jobs.whole_records(found).count() == 2
    damaged = found.union(spark.createDataFrame([("gap", None)], found.schema))
    with pytest.raises(Exception, match="read back whole"):
        jobs.whole_records(damaged).collect()
