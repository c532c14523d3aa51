import base64
import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest

from kilnbook.llm import queries, zip_directory
from kilnbook.llm.datasets import TEXT_SCHEMAS
from kilnbook.llm.warc_records import parse_record
from kilnbook.llm.web_archives import read_index, read_records, write_packages

# Synthetic test data, including the pages and URLs that imitate WARC headers.
PAGES = [
    (1, "https://a.example/1", "<p>één</p>"),
    (7, "https://a.example/7", "<p>één</p>"),
    (7, "https://a.example/7", "<p>één</p>"),
    (None, None, "<p>één</p>"),
    (2, "", None),
    (-3, "no url\r\nWARC-Type: revisit\r\n\r\n", ""),
    (4, '!meta 0 {"a": "\u2028"}', "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (5, "https://b.example/long", "long 🙂 " * 500_000),
    (None, "https://b.example/anonymous", "alone"),
]


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(payload, stated=None):
    block = b"HTTP/1.0 200 OK\r\n\r\n" + payload
    header = "WARC/1.0\r\nwarc-type: response\r\nContent-Type:\r\n application/http\r\n"
    header += f"WARC-Payload-Digest: sha1:{stated or hashlib.sha1(payload).hexdigest()}\r\nContent-Length: {len(block)}"
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_pages_round_trip_as_response_and_revisit_records(spark, text_data):
    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = max(
            (
                other_id
                for other_id, _, text in PAGES
                if (text or "") == (html or "") and other_id
            ),
            default=None,
        )
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected[page_id, len(payload), digest(payload), *type_and_reference] += 1
    assert (
        Counter(
            row[:5]
            for row in queries.archived_pages(spark, text_data(pages=PAGES)).collect()
        )
        == expected
    )


def test_packages_are_valid_zip_files_and_preserve_payloads(frame, work):
    pages = [
        (i, f"https://example.org/{i}", "page" * (i % 4), "clash") for i in range(60)
    ]
    packages_df = write_packages(
        frame(pages, f"{TEXT_SCHEMAS['pages']}, payload string"),
        work,
        8,
        package_bytes=1000,
    )
    assert packages_df.count() > 15
    for (path,) in packages_df.collect():
        with zipfile.ZipFile(path) as package:
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )

    records = {
        row.page_id: row for row in read_records(read_index(packages_df)).collect()
    }
    assert Counter(row.refers_to for row in records.values()) == {
        None: 32,
        58: 14,
        59: 14,
    }
    by_record_id = {row.record_id: row for row in records.values()}
    for page_id, url, html, _ in pages:
        page_record = records[page_id]
        assert (
            page_record.url,
            by_record_id.get(page_record.refers_to_record, page_record).payload,
        ) == (url, html.encode())
    assert [
        row.page_id
        for row in read_records(
            read_index(packages_df).filter("url like '%/17'")
        ).collect()
    ] == [17]


@pytest.mark.parametrize("zip_64", [False, True])
def test_reads_third_party_packages(frame, tmp_path, monkeypatch, zip_64):
    if zip_64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    members = {
        "a.warc": [record(b"one"), record(b"two")],
        "ü.warc.gz": [gzip.compress(record(b"three"))],
    }
    index_lines = [b'!meta 0 {"format": "cdxj"}\n']
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as package:
        package.comment = b"PK\x05\x06 is also in this comment, which is long enough for an end record"
        for name, records in members.items():
            package.writestr(f"archive/{name}", b"".join(records))
            for i, record_bytes in enumerate(records):
                location = {
                    "filename": name,
                    "offset": str(len(b"".join(records[:i]))),
                    "length": str(len(record_bytes)),
                }
                index_lines.append(
                    f"org,example)/ 20260101000000 {json.dumps(location)}\n".encode()
                )
        package.writestr(
            "indexes/index.cdx.gz",
            b"".join(map(gzip.compress, index_lines)),
            zipfile.ZIP_DEFLATED,
        )
    assert (b"PK\x06\x06" in (tmp_path / "other.wacz").read_bytes()) == zip_64
    packages_df = frame(
        [(str(tmp_path / "other.wacz"),)] * 2 + [(None,)], "package string"
    )
    assert sorted(
        row.payload for row in read_records(read_index(packages_df)).collect()
    ) == [b"one", b"three", b"two"]


def test_lists_zip_directory_with_more_than_65535_members():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        for i in range(66_000):
            package.writestr(str(i), str(i))
    file = pa.BufferReader(buffer.getvalue())
    members = zip_directory.list_members(file)
    assert len(members) == 66_000
    assert list(zip_directory.iter_member_lines(file, members[-1])) == [b"65999"]


@pytest.mark.parametrize("content", [b"", b"PK\x05\x06", b"not a package" * 10])
def test_rejects_non_zip_files(content):
    with pytest.raises(ValueError, match="ZIP"):
        zip_directory.list_members(pa.BufferReader(content))


def test_rejects_corrupt_records():
    # These records are deliberately corrupted: one has a mismatched digest, the other is truncated.
    with pytest.raises(ValueError, match="digest"):
        parse_record(record(b"changed", stated=digest(b"original")))
    with pytest.raises(ValueError, match="whole"):
        parse_record(record(b"cut off")[:-6])
