"""Archives: a round trip, revisits, and salvage of files damaged on purpose."""

import gzip
import hashlib

from mercata.llm import warc


def record(i: int, payload: bytes) -> bytes:
    return warc.warc_record(i, "http://a.example/", payload, hashlib.sha1(payload).hexdigest(), len(payload), None)


def test_round_trip_with_revisits(spark, tmp_path):
    long = "é" * 600
    pages = spark.createDataFrame([(1, "u", long), (2, "u", long), (3, None, "short"), (4, "u", "short"), (5, "u", None)],
                                  "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_path}/archives")
    rows = {r["record_id"]: r for r in warc.read_archives(spark, f"{tmp_path}/archives").collect()}
    assert len(rows) == 5 and not any(r["problem"] for r in rows.values())
    assert rows["<urn:page:1>"]["record_type"] == "revisit" and rows["<urn:page:1>"]["refers_to"] == "<urn:page:2>"
    for i, text in ((2, long), (3, "short"), (4, "short"), (5, "")):
        r = rows[f"<urn:page:{i}>"]
        assert (r["record_type"], bytes(r["payload"]).decode()) == ("response", text)
    assert rows["<urn:page:1>"]["payload_bytes"] == 1200
    assert rows["<urn:page:1>"]["payload_digest"] == hashlib.sha1(long.encode()).hexdigest()


def test_salvage_recovers_later_records_and_reports_gaps():
    # Archives deliberately corrupted for the test.
    for pack in (lambda x: x, gzip.compress):
        parts = [pack(record(i, b"payload %d " % i * 50)) for i in range(4)]
        broken = bytearray(parts[1])
        broken[len(broken) // 2] ^= 0xFF
        cut = parts[3][:len(parts[3]) * 2 // 3]
        data = b"junk" + parts[0] + bytes(broken) + parts[2] + cut
        found = list(warc.salvage(data))
        assert [f["warc-record-id"] for *_, f, _ in found if f] == ["<urn:page:0>", "<urn:page:2>"]
        gaps = [data[a:b] for a, b, f, _ in found if f is None]
        assert gaps == [b"junk", bytes(broken), cut]
        assert [a for a, *_ in found] == [0, *[b for _, b, *_ in found][:-1]]
    assert list(warc.salvage(b"")) == []


def test_records_around_a_fault_inside_one_member_are_recovered():
    # Archives deliberately corrupted for the test.
    noise = [b"".join(hashlib.sha256(b"%d-%d" % (i, j)).digest() for j in range(2000)) for i in range(5)]
    parts = [record(i, payload) for i, payload in enumerate(noise)]
    plain = bytearray(b"".join(parts))
    plain[len(parts[0]) + len(parts[1]) // 2] ^= 0xFF
    pages = lambda data: [f["warc-record-id"][10:-1] for *_, f, _ in warc.salvage(data) if f]
    whole = gzip.compress(bytes(plain))
    assert pages(whole) == ["0", "2", "3", "4"]
    assert [r for *_, f, r in warc.salvage(whole) if f is None] == [
        f"payload digest differs (unpacked bytes {len(parts[0])} to {len(parts[0]) + len(parts[1])})"]
    packed = gzip.compress(b"".join(parts))
    after = gzip.compress(record(9, b"after"))
    assert pages(packed[:len(packed) * 7 // 10]) == ["0", "1", "2"]
    assert pages(packed[:len(packed) * 7 // 10] + after) == ["0", "1", "2", "9"]
    checksum = packed[:-8] + bytes(4) + packed[-4:]
    assert pages(after[:-9]) == ["9"]  # its payload is whole
    assert pages(checksum + after) == ["0", "1", "2", "3", "4", "9"]
    found = list(warc.salvage(packed[:len(packed) // 2] + b"\xff" * 50 + after))
    assert found[0][0] == 0 and found[-1][2]["warc-record-id"] == "<urn:page:9>"
    assert all(later[0] in (earlier[0], earlier[1]) for earlier, later in zip(found, found[1:]))


def test_archives_are_bounded_and_pages_may_lack_an_id(spark, tmp_path):
    text = lambda i: "".join(hashlib.sha256(b"%d-%d" % (i, j)).hexdigest() for j in range(100))
    pages = [(i, "u", text(i)) for i in range(40)] + [(None, None, "short"), (None, "u", text(3)), (3, "u", text(3))]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    warc.write_archives(df, f"{tmp_path}/archives", archive_bytes=20_000)
    sizes = [f.stat().st_size for f in (tmp_path / "archives").glob("part-*")]
    assert len(sizes) > 5 and max(sizes) < 30_000
    rows = warc.read_archives(spark, f"{tmp_path}/archives").collect()
    assert not any(r["problem"] for r in rows)
    key = lambda r: (r[0] or "", r[1])
    assert sorted(((r["record_id"], bytes(r["payload"]).decode()) for r in rows), key=key) == sorted(
        ((f"<urn:page:{i}>" if i is not None else None, html) for i, _, html in pages), key=key)
