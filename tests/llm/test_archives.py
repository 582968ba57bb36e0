"""ARC to WARC and back, on archives made up for the test."""

import gzip

from facility_analytics.llm import archives

V1 = "URL IP-address Archive-date Content-type Archive-length"
V2 = "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
HTTP = b"HTTP/1.0 200 OK\r\nX-Rank: %d\r\n\r\n"


def arc(version, records):
    fields, rest = (V1, "") if version == 1 else (V2, " 200 - - 0 f.arc")
    block = f"{version} 0 Test\n{fields}\n".encode()
    parts = [f"filedesc://f.arc 0.0.0.0 20200102 text/plain{rest} {len(block)}\n".encode() + block]
    for url, date, body in records:
        parts.append(b"\n" + f"{url} 192.0.2.7 {date} text/html{rest} {len(body)}\n".encode() + body)
    return b"".join(parts)


def test_round_trip(spark, tmp_path):
    bodies = [b"", b"<p>\r\n\r\nWARC/1.0\r\n\r\n</p>", "é\n".encode(), b"\xff\x00\xfe", b"", b"x" * 300_000, b"x" * 300_000]
    one = [(f"http://a.example/{i} b", "20200102030405", HTTP % (9 - i) + body) for i, body in enumerate(bodies)]
    two = [("http://b.example/", "202001", HTTP % 20 + bodies[1]), ("dns:b.example", "20200102030405", b"192.0.2.7")]
    files = [("1", arc(1, one), 0), ("2", gzip.compress(arc(2, two)), 0), ("3", None, 0), ("4", b"", 0), ("5", arc(2, []), 0)]
    files = spark.createDataFrame(files, "path string, content binary, payload int")
    records = archives.read_arc(files)
    assert records.count() == 9
    folder = str(tmp_path / "warc")
    archives.write_warc(archives.with_revisits(records, archives.http_field("x-rank").cast("int")), folder)
    read = {r.url: r for r in archives.read_warc(spark, folder).collect()}
    assert len(read) == 9 and all(r.intact in (True, None) for r in read.values())
    ids = {r.record_id: url for url, r in read.items()}
    # The smaller rank is the response.
    revisits = {r.url: ids[r.refers_to] for r in read.values() if r.record_type == "revisit"}
    name = "http://a.example/{} b".format
    assert revisits == {name(0): name(4), name(5): name(6), "http://b.example/": name(1)}
    for i, body in enumerate(bodies):
        r = read[name(i)]
        assert (r.payload_bytes, r.payload_digest, r.date) == (len(body), archives.digest(body), "2020-01-02T03:04:05Z")
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == body
    assert (read["dns:b.example"].record_type, read["http://b.example/"].date) == ("resource", "2020-01-01T00:00:00Z")


def test_nothing_to_convert(spark, tmp_path):
    records = archives.read_arc(spark.createDataFrame([], "path string, content binary"))
    archives.write_warc(archives.with_revisits(records, archives.http_field("x")), str(tmp_path / "none"))
    assert archives.read_warc(spark, str(tmp_path / "none")).count() == 0
