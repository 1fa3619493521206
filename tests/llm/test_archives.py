"""ARC files, written by hand for these tests, through the conversion to WARC and back."""

import gzip
import hashlib
from base64 import b32encode

import pytest

from panora.llm.archives import archive_files, http_field, mark_revisits, read_arc, read_warc, write_warc

ONE = b"1 0 Crawler\nURL IP-address Archive-date Content-type Archive-length\n"
TWO = b"2 0 Crawler\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def record(line, block):
    return line + b" %d\n" % len(block) + block + b"\n"


def page(number, body):
    return b"HTTP/1.0 200 OK\r\nX-Number: %d\r\n\r\n" % number + body


OLD = [
    record(b"filedesc://a.arc 0.0.0.0 19990102030405 text/plain", ONE),
    record(b"http://a.example/with space 192.0.2.1 19990102030405 text/html", page(1, b"same\r\n\r\n\xff")),
    record(b"dns:a.example 192.0.2.2 199901020304 text/dns", b"a.example. 1 IN A 192.0.2.1"),
]
NEW = [
    record(b"filedesc://b.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 b.arc", TWO),
    record(b"http://b.example/ 192.0.2.3 20010101000000 text/html 200 - - 99 b.arc", page(2, b"same\r\n\r\n\xff")),
    record(b"http://c.example/ 192.0.2.3 20010101000001 text/html 404 - - 99 b.arc", page(3, b"")),
    record(b"http://d.example/ 192.0.2.3 20010101000002 text/html 200 - - 99 b.arc", page(4, b"WARC/1.1\r\n\r\n" * 3000)),
]


@pytest.fixture
def records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc" / "a.arc").write_bytes(b"".join(OLD))
    (tmp_path / "arc" / "b.arc.gz").write_bytes(b"".join(map(gzip.compress, NEW)))
    return read_arc(archive_files(spark, f"{tmp_path}/arc"))


def test_both_versions_are_read(records):
    rows = {r.target_uri: r for r in records.collect()}
    assert len(rows) == 5 and len({r.record_id for r in rows.values()}) == 5
    old, dns = rows["http://a.example/with space"], rows["dns:a.example"]
    assert (old.warc_type, old.warc_date, old.ip_address) == ("response", "1999-01-02T03:04:05Z", "192.0.2.1")
    assert old.payload == b"same\r\n\r\n\xff"
    assert old.payload_digest == b32encode(hashlib.sha1(old.payload).digest()).decode()
    assert (dns.warc_type, dns.content_type, dns.warc_date) == ("resource", "text/dns", "1999-01-02T03:04:00Z")


def test_round_trip_with_revisits(spark, records, tmp_path):
    write_warc(mark_revisits(records), f"{tmp_path}/warc")
    back = read_warc(archive_files(spark, f"{tmp_path}/warc")).withColumn("number", http_field("x-number"))
    back = {r.number or r.warc_type: r for r in back.collect()}
    before = {r.record_id: r for r in records.collect()}
    assert (back["2"].warc_type, back["2"].refers_to, back["2"].payload) == ("revisit", back["1"].record_id, None)
    for name in ("1", "3", "4", "resource"):
        assert back[name].asDict() == before[back[name].record_id].asDict() | {"number": back[name].number}
    assert back["warcinfo"].payload.startswith(b"software")


def test_small_payloads_stay_and_order_decides(records):
    kept = mark_revisits(records, smallest=8).where("warc_type = 'revisit'").count()
    assert (kept, mark_revisits(records, smallest=10).where("warc_type = 'revisit'").count()) == (1, 0)
    last = mark_revisits(records, [-http_field("X-Number").cast("int")])
    assert [r.target_uri for r in last.where("warc_type = 'revisit'").collect()] == ["http://a.example/with space"]


def test_broken_and_missing_files(spark, tmp_path):
    (tmp_path / "cut.arc").write_bytes(b"".join(OLD)[:-20])
    with pytest.raises(Exception, match="no whole ARC record"):
        read_arc(archive_files(spark, str(tmp_path))).collect()
    nothing = spark.createDataFrame([], "path string, content binary")
    assert read_arc(nothing).count() == read_warc(nothing).count() == 0
