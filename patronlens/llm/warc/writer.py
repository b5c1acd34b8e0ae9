"""Write pages as WARC files, deduplicating payloads with revisit records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.operators.joins import lookup_join

PAGE_ID_FIELD = "WARC-Page-ID"

_CRLF = "\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per ``page_id, url, html`` row to a new directory, with one file per partition.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Among duplicate payloads of at least
    ``min_revisit_bytes``, the rows with the largest ``page_id`` become response records and the rest become revisit
    records; null IDs sort lowest. Rows with the same ID and payload share a record ID. Spaces, tabs and line breaks in
    a URL are percent-encoded, and the header field for a null URL or ID is omitted. ``captured_at`` sets the record
    date and defaults to the current time.

    Only digests are shuffled to find duplicates. Output goes through Spark's built-in writer and commit protocol, so
    any file system Spark supports will work, and task retries leave no partial or duplicate files.
    """
    payload = F.coalesce("html", F.lit(""))
    records_df = pages_df.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.sha2(payload, 256).alias("content"),
    )
    digest_groups = records_df.filter(
        F.octet_length("payload") >= min_revisit_bytes
    ).groupBy("content")
    originals_df = digest_groups.agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("rows")
    )
    records_df = lookup_join(
        records_df, originals_df.filter("rows > 1").drop("rows"), ["content"], "left"
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records_df.select(_format_record(F.lit(warc_date))).write.text(
        output_dir, compression="none", lineSep=2 * _CRLF
    )


def _format_record(warc_date: Column) -> Column:
    """Serialize a row as a WARC record, without the trailing record separator."""
    original = F.col("original")
    payload = F.col("payload")
    is_revisit = original.isNotNull() & ~original.page_id.eqNullSafe(F.col("page_id"))
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.octet_length(payload),
        },
    )
    body = F.when(is_revisit, "").otherwise(payload)
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_url(F.col("url")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.sha1(payload)),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original.page_id)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, _escape_url(original.url)),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(_format_header("WARC/1.1", fields), http_header, body)


def _format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Serialize a header, including its terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(_CRLF, F.lit(start_line), *lines, F.lit(_CRLF))


def _record_id(page_id: Column) -> Column:
    """Build a deterministic, name-based UUID, so revisits can derive their response's ID and retries reproduce it."""
    digest = F.md5(F.concat_ws(" ", page_id.cast("string"), "content"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _escape_url(url: Column) -> Column:
    for char in " \t\r\n":
        url = F.replace(url.cast("string"), F.lit(char), F.lit(f"%{ord(char):02X}"))
    return url
