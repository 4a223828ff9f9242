import base64
import gzip
import hashlib
import json
from pathlib import Path

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    records,
    load_sample_table,
    with_conflicting_columns,
)
from wickline.llm.queries import round_trip_warc_pages
from wickline.llm.warc_archives import (
    INDEX_SUFFIX,
    normalise_archives,
    read_index,
    read_records,
)
from wickline.llm.warc_records import write_page_archives
from wickline.operators import lookups

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic HTML and URL that attempt WARC header injection.
FORGED_HTML = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
FORGED_URL = "http://example.com/é \r\nContent-Length: 0\r\n\r\n"


def expected_page_rows(pages: list[tuple]) -> list[dict]:
    first_id_by_payload, rows = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: page[0]):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        rows.append(
            {
                "page_id": page_id,
                "payload_bytes": len(payload),
                "payload_digest": base64.b32encode(
                    hashlib.sha1(payload).digest()
                ).decode(),
                "record_type": "response" if first_id == page_id else "revisit",
                "refers_to": None if first_id == page_id else first_id,
            }
        )
    return rows


def record(record_id: int, body: bytes) -> bytes:
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:{record_id}>\r\n"
    )
    return f"{header}Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


def run_normalisation(spark, tmp_path: Path, compressed: bytes) -> tuple[dict, Path]:
    input_dir = tmp_path / "in put"
    output_dir = tmp_path / "out put"
    input_dir.mkdir(exist_ok=True)
    (input_dir / "crawl.warc.gz").write_bytes(compressed)
    (report,) = records(
        normalise_archives(spark, str(input_dir), str(output_dir)), "source"
    )
    return report, output_dir


def test_sample_pages_round_trip(spark, supplied_dir):
    pages = [tuple(page.values()) for page in load_sample_table("pages")]
    assert records(
        round_trip_warc_pages(spark, supplied_dir), "page_id"
    ) == expected_page_rows(pages)


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_edge_case_pages_round_trip(
    cramped_spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", broadcast_rows)
    html_bodies = [*EDGE_CASE_TEXTS, FORGED_HTML, "é" * 1_500_000, *["common"] * 200]
    pages = [
        (7 - n, (None, FORGED_URL)[n % 2], html) for n, html in enumerate(html_bodies)
    ]
    pages += pages[:5]
    pages_df = with_conflicting_columns(
        cramped_spark.createDataFrame(pages, PAGES_SCHEMA), "digest", "refers_to"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    assert records(
        round_trip_warc_pages(cramped_spark, str(tmp_path)), "page_id"
    ) == expected_page_rows(pages)


def test_empty_input_returns_no_records(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert round_trip_warc_pages(spark, str(tmp_path)).isEmpty()


def test_small_payloads_and_null_id_pages_are_not_deduplicated(spark, tmp_path):
    pages = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (4, "u", "abc"),
        (None, "u", "abc"),
    ]
    write_page_archives(
        spark.createDataFrame(pages, PAGES_SCHEMA),
        f"{tmp_path}/raw",
        min_revisit_bytes=3,
    )
    normalise_archives(spark, f"{tmp_path}/raw", f"{tmp_path}/warc")
    index_entries = records(read_index(spark, f"{tmp_path}/warc"), "record_id")
    assert [entry["record_type"] == "revisit" for entry in index_entries] == [
        0,
        0,
        0,
        1,
        0,
    ]


def test_writes_each_record_as_indexed_gzip_member(spark, tmp_path):
    bodies = [b"", bytes(range(256)) * 9000, FORGED_HTML.encode(), b"last"]
    input_records = [record(record_id, body) for record_id, body in enumerate(bodies)]
    for _ in range(2):
        report, output_dir = run_normalisation(
            spark, tmp_path, gzip.compress(b"".join(input_records))
        )
    assert (report["records"], report["error"]) == (4, None)
    (archive,) = output_dir.glob("*.warc.gz")
    data = archive.read_bytes()
    index_lines = Path(f"{archive}{INDEX_SUFFIX}").read_text().splitlines()
    members = [
        data[entry["offset"] :][: entry["length"]]
        for entry in map(json.loads, index_lines)
    ]
    assert [gzip.decompress(member) for member in members] == input_records
    assert b"".join(members) == data
    filtered_index_df = read_index(spark, str(output_dir)).where(
        "record_id = '<urn:test:2>'"
    )
    assert [row.payload for row in read_records(filtered_index_df).collect()] == [
        bodies[2]
    ]


# Deliberately corrupted archives, each starting with one valid record.
@pytest.mark.parametrize(
    "damage",
    [
        gzip.compress(record(1, b"0123456789" * 50))[:-30],
        gzip.compress(record(1, b"body")[:-6]),
        gzip.compress(b"WARC/1.0\r\nWARC-Type: resource\r\n\r\n"),
        gzip.compress(b"<html>"),
        b"not gzip",
        gzip.compress(record(1, b"").replace(b"urn:test", b"x" * (16 << 20))),
    ],
    ids=[
        "cut stream",
        "cut record",
        "no length",
        "no record",
        "no gzip",
        "endless header",
    ],
)
def test_recovers_complete_records_from_corrupt_archive(spark, tmp_path, damage):
    report, output_dir = run_normalisation(
        spark, tmp_path, gzip.compress(record(0, b"good")) + damage
    )
    assert report["records"] == 1 and report["error"]
    assert gzip.decompress(next(output_dir.glob("*.warc.gz")).read_bytes()) == record(
        0, b"good"
    )
