"""Tests for reading third-party WARC files. Records are synthetic, some deliberately truncated."""

import base64
import gzip
import hashlib

import pytest
from pyspark.errors import PythonException

from tests.llm.support import sort_rows
from wattledger.llm import warc, warc_files

pytestmark = pytest.mark.usefixtures("table")

BODY = b"<p>one\r\n\r\ntwo</p>"
SHA1 = hashlib.sha1(BODY)
BASE32_DIGEST = base64.b32encode(SHA1.digest()).decode()


def make_warc_record(record_type, target_uri, digest, block=b""):
    header = (
        f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Target-URI:{target_uri}\r\n"
        f"WARC-Payload-Digest: {digest}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_resolves_revisits_across_third_party_format_variants(spark, tmp_path):
    http_response = b"HTTP/1.0 200 OK\nServer: old\n\n" + BODY
    response = make_warc_record(
        "response", " <http://a.test/>", f"sha1:{SHA1.hexdigest()}", http_response
    )
    revisits = [
        make_warc_record(
            "revisit", "\r\n\thttp://b.test/", f"sha1:{BASE32_DIGEST.lower()}"
        ),
        make_warc_record("revisit", " http://c.test/", f"SHA-1:{SHA1.hexdigest()}"),
        make_warc_record(
            "revisit", " http://d.test/", f"sha256:{hashlib.sha256(BODY).hexdigest()}"
        ),
    ]
    (tmp_path / "first.warc").write_bytes(response)
    (tmp_path / "second.warc.gz").write_bytes(gzip.compress(b"".join(revisits)))
    records = warc_files.read_archives(spark, str(tmp_path))

    resolved = warc.resolve_revisits(records).select(
        "url", "payload_digest", "payload_bytes"
    )
    assert sort_rows(resolved.collect()) == [
        *((f"http://{host}.test/", BASE32_DIGEST, len(BODY)) for host in "abc"),
        ("http://d.test/", None, None),
    ]
    restored = warc.restore_payloads(records).orderBy("url")
    assert [row.payload for row in restored.collect()] == [BODY, BODY, BODY, None]


@pytest.mark.parametrize(
    ("size", "complaint"), [(40, "without a length"), (-8, "inside a record")]
)
def test_truncated_archive_fails_job(spark, tmp_path, size, complaint):
    record = make_warc_record(
        "response", " http://a.test/", f"sha1:{BASE32_DIGEST}", BODY
    )
    (tmp_path / "cut.warc").write_bytes(record[:size])
    with pytest.raises(PythonException, match=complaint):
        warc_files.read_archives(spark, str(tmp_path)).collect()
