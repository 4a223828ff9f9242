"""Write web pages as WARC records, deduplicating payloads with revisit records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.operators.lookups import broadcast_if_small
from wickline.sources.folders import checkpoint

RECORD_END = "\r\n\r\n"

_PAGE_URN = "urn:wickline:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)

# The base32hex alphabet produced by Spark's `conv`, and the standard RFC 4648 base32 alphabet.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in uppercase base32, following WARC convention."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    return F.translate(F.array_join(digits, ""), _BASE32HEX_DIGITS, _BASE32_DIGITS)


def to_record_id(page_id: Column) -> Column:
    return F.concat_ws("", F.lit(f"<{_PAGE_URN}"), page_id, F.lit(">"))


def parse_page_id(record_id: Column) -> Column:
    """Extract the page ID encoded by `to_record_id`. Return null for IDs from other writers."""
    return F.regexp_extract(record_id, f"^<{_PAGE_URN}(-?[0-9]+)>$", 1).try_cast(
        "bigint"
    )


def write_page_archives(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    records_per_archive: int = 50_000,
) -> None:
    """Write one WARC record per (`page_id`, `url`, `html`) row to a new folder.

    Spark writes each archive as a single gzip stream. Among pages with identical payloads of at
    least `min_revisit_bytes`, the one with the lowest ID becomes a response record and the rest
    become revisits of it. Records are timestamped with `captured_at`, which defaults to now.

    A null `html` becomes an empty payload and a null `url` becomes `about:blank`. Rows sharing an
    ID must be exact duplicates, and each produces the same record. A page with a null ID is always
    a response. Other columns are ignored, and empty input produces an empty archive.
    """
    html = F.coalesce("html", F.lit(""))
    hashed_df = pages_df.select(
        "page_id", "url", html.alias("html"), payload_digest(html).alias("digest")
    )
    revisits_df = broadcast_if_small(_find_revisits(hashed_df, min_revisit_bytes))
    timestamp = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records_df = hashed_df.join(revisits_df, "page_id", "left").select(
        _format_record(timestamp).alias("value")
    )
    # These intermediate archives are rewritten when indexed, so favour speed over compression.
    writer = records_df.write.option("zlib.compress.level", "BEST_SPEED")
    writer.option("maxRecordsPerFile", records_per_archive).text(
        folder, "gzip", RECORD_END
    )


def _find_revisits(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Map each page that duplicates an earlier payload to the lowest page ID with that payload."""
    eligible_df = pages_df.where(F.octet_length("html") >= min_bytes)
    digests_df = checkpoint(eligible_df.select("page_id", "digest"))
    id_ranges_df = digests_df.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")
    )
    # Checkpoint first so AQE can split skewed join partitions caused by very common payloads.
    duplicate_digests_df = checkpoint(id_ranges_df.where("refers_to < last"))
    revisits_df = digests_df.join(duplicate_digests_df, "digest").where(
        "page_id > refers_to"
    )
    return revisits_df.groupBy("page_id").agg(F.min("refers_to").alias("refers_to"))


def _format_record(timestamp: str) -> Column:
    is_revisit = F.col("refers_to").isNotNull()
    http_header = F.concat(
        F.lit(_HTTP_HEADER_PREFIX), F.octet_length("html"), F.lit(RECORD_END)
    )
    payload = F.when(is_revisit, "").otherwise(F.col("html"))
    target_uri = F.coalesce("url", F.lit("about:blank"))
    for char in "\t\n\r ":
        target_uri = F.replace(target_uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": to_record_id(F.col("page_id")),
        "WARC-Date": F.lit(timestamp),
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, to_record_id(F.col("refers_to"))),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(payload),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    warc_header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines)
    return F.concat(warc_header, F.lit(RECORD_END), http_header, payload)
