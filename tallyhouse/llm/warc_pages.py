"""Write web pages to a WARC archive with payload deduplication, and read them back."""

from datetime import UTC, datetime
from string import ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.warc_source import read_warc, register_warc
from tallyhouse.operators.hot_keys import SkewJoinTable

# WARC 1.1 profile for a revisit record whose payload is stored in another record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_ID_PREFIX = "<urn:page:"
# Keep partitions small because pages decompress to several times their size on disk.
_PARTITION_BYTES = 16 << 20


def archive_pages(
    pages: DataFrame,
    path: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> None:
    """Append one record per row of `pages` (page_id, url, html) to the archive directory `path`.

    The payload is the UTF-8 encoded html, or empty if html is null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the largest page_id is written as a response
    record and the others as revisit records. A null page_id sorts lowest, and duplicate rows
    produce duplicate records. A null url is omitted from the header. `fetched_at` defaults to the
    current time. `pages` is scanned twice.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    df = pages.select("page_id", "url", payload.alias("payload"))
    df = df.withColumn("sha1", F.sha1("payload"))
    digest_groups = df.filter(F.length("payload") >= min_revisit_bytes).groupBy("sha1")
    digest_groups = digest_groups.agg(
        F.max("page_id").alias("response"), F.count("*").alias("pages")
    )
    duplicate_digests = SkewJoinTable(
        digest_groups.filter(F.col("pages") > 1), "sha1", load="pages"
    )

    is_revisit = F.col("response").isNotNull() & ~F.col("page_id").eqNullSafe(
        F.col("response")
    )
    warc_date = (fetched_at or datetime.now(UTC)).astimezone(UTC)
    records = duplicate_digests.join_to(df, "page_id", "left").select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _build_record_id("page_id").alias("record_id"),
        F.lit(f"{warc_date:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))).alias("payload_digest"),
        F.when(is_revisit, _build_record_id("response")).alias("refers_to"),
        F.when(is_revisit, IDENTICAL_PAYLOAD_PROFILE).alias("profile"),
        F.lit(200).alias("http_status"),
        F.lit("text/html; charset=utf-8").alias("media_type"),
        F.length("payload").alias("http_length"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
    register_warc(pages.sparkSession)
    records.write.format("warc").mode("append").save(path)


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive written by `archive_pages`, returning one row per record.

    The columns are page_id, payload_bytes, payload_digest (base32 SHA-1), record_type, refers_to
    (the page_id a revisit references), url and html. For response records, the size and digest are
    computed from the payload. Revisit records have null html and report the size and digest of the
    referenced payload.
    """
    is_page = F.col("record_type").isin("response", "revisit")
    records = read_warc(spark, path, is_page, partitionBytes=_PARTITION_BYTES)
    is_response = F.col("record_type") == "response"
    header_digest = F.substring_index("payload_digest", ":", -1)
    return records.withColumn("sha1", F.sha1("payload")).select(
        _parse_page_id("record_id").alias("page_id"),
        F.when(is_response, F.length("payload"))
        .otherwise(F.col("http_length"))
        .alias("payload_bytes"),
        F.when(is_response, _hex_to_base32(F.col("sha1")))
        .otherwise(header_digest)
        .alias("payload_digest"),
        "record_type",
        _parse_page_id("refers_to").alias("refers_to"),
        F.col("target_uri").alias("url"),
        F.when(is_response, F.col("payload").cast("string")).alias("html"),
    )


def _build_record_id(page_id_col: str) -> Column:
    page_id_str = F.coalesce(F.col(page_id_col).cast("string"), F.lit(""))
    return F.concat(F.lit(_ID_PREFIX), page_id_str, F.lit(":"), "sha1", F.lit(">"))


def _parse_page_id(record_id_col: str) -> Column:
    return F.regexp_extract(record_id_col, f"^{_ID_PREFIX}([^:]*):", 1).try_cast("long")


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a 40-digit hex digest to RFC 4648 base32, 40 bits at a time."""
    hex_chunks = (F.substring(sha1, start, 10) for start in range(1, 40, 10))
    base32_chunks = (F.lpad(F.conv(chunk, 16, 32), 8, "0") for chunk in hex_chunks)
    return F.translate(
        F.concat(*base32_chunks),
        digits + ascii_uppercase[:22],
        ascii_uppercase + "234567",
    )
