"""Archives as other tools write them, with made-up pages."""

import base64
import gzip
import hashlib
import io

import pytest

from logsentry.llm import warc


class File(io.BytesIO):
    def size(self):
        return len(self.getvalue())


def record(body: bytes, digest: str, http: bytes = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n", **more: str) -> bytes:
    fields = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Date": "2026-06-01T00:00:00Z",
              "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": digest, **more}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return head.encode() + f"Content-Length: {len(http + body)}\r\n\r\n".encode() + http + body + b"\r\n\r\n"


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_http_headers_are_no_payload(pack):
    page = b"<p>made up</p>\r\n\r\nmore"
    sha256 = "sha256:" + hashlib.sha256(page).hexdigest()
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(page).digest()).decode()
    records = [record(page, sha256), record(page, sha1), record(page, "md5:unchecked"), record(b"", "", http=b"HTTP/1.1 204 No Content\r\n\r\n")]
    found = list(warc.salvage(File(b"".join(map(pack, records)))))
    assert [(payload, problem) for _, _, _, payload, problem in found] == [(page, None)] * 3 + [(b"", None)]
    wrong = [record(page, sha1.lower()[:-1] + "x"), record(page, sha256, **{"WARC-Block-Digest": sha256})]
    assert [problem for *_, problem in warc.salvage(File(b"".join(map(pack, wrong))))] == ["wrong digest"]


def test_written_records_have_all_required_fields(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.example/", "x" * 200), (2, "http://b.example/", "x" * 200), (3, None, None)],
                                  "page_id long, url string, html string")
    path = f"{tmp_path}/archive"
    warc.write_pages(pages, path)
    found = []
    for row in spark.read.format("binaryFile").load(path).collect():
        found += [fields for _, _, fields, _, problem in warc.salvage(File(bytes(row["content"]))) if not problem]
    assert len(found) == 3
    assert all({"warc-type", "warc-record-id", "warc-date", "content-length"} <= set(fields) for fields in found)
    assert [f["warc-profile"] for f in found if f["warc-type"] == "revisit"] == [warc.SAME_PAYLOAD]
