"""Write web pages to WARC archives with payload deduplication, and read archives as DataFrames."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    map_from_arrays,
    md5,
    regexp_replace,
    sha1,
    spark_partition_id,
    substring_index,
    when,
)

from wearmart.llm.corpus import utf8_bytes
from wearmart.llm.warc.source import WarcSource
from wearmart.operators.skew import lookup_join
from wearmart.scratch import materialize

MIN_REVISIT_BYTES = 1000

_FILTER_PUSHDOWN = "spark.sql.python.filterPushdown.enabled"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def register(spark: SparkSession) -> None:
    """Register the ``warc`` data source and enable the filter pushdown it requires."""
    spark.conf.set(_FILTER_PUSHDOWN, "true")
    spark.dataSource.register(WarcSource)
    # Spark resolves formats through the thread's active session, which is unset in a new thread.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)


def read_warc(
    spark: SparkSession,
    path: str,
    predicate: Column | str = "true",
    payloads: bool = True,
) -> DataFrame:
    """Read records from an archive, or from all ``.warc`` and ``.warc.gz`` files under a directory.

    Comparisons in ``predicate`` on columns other than the two header maps and the payload are
    pushed down and evaluated on the headers, so payloads of non-matching records are skipped.
    A corrupt file fails the job with an error that names the file.
    """
    register(spark)
    options = {
        "payloads": payloads,
        "partitionBytes": spark._jconf.filesMaxPartitionBytes(),
    }
    records = spark.read.format("warc").options(**options).load(path).filter(predicate)
    # Spark keeps one reader per loaded table, so filters pushed by one query would leak into others.
    # This always-true but nondeterministic predicate blocks any further pushdown.
    return records.filter(spark_partition_id() >= 0)


def write_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    fetched_at: datetime | None = None,
) -> None:
    """Append one WARC record per (``page_id``, ``url``, ``html``) row to an archive directory.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the highest id becomes the response record
    and the others become revisit records that refer to it. Rows tied for that id are all responses,
    and null ids sort lowest. A null URL is written as ``about:blank``. No other columns are read.
    """
    page_payloads = pages.select("page_id", "url", utf8_bytes("html").alias("payload"))
    page_payloads = page_payloads.withColumn("digest", sha1("payload"))
    duplicates = (
        page_payloads.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    records = _build_warc_records(
        lookup_join(page_payloads, materialize(duplicates, "copied"), ["digest"]),
        fetched_at,
    )
    register(pages.sparkSession)
    records.write.format("warc").mode("append").save(path)


def list_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return metadata for each page in the archives written by :func:`write_pages`.

    The columns are ``page_id``, the full payload's ``payload_bytes`` and SHA-1 ``payload_digest``,
    ``record_type``, and ``refers_to`` (the page a revisit references). Size and digest are computed
    from the stored payload for responses, and taken from the headers for revisits.
    """
    headers = col("headers")
    is_revisit = col("record_type") == "revisit"
    declared_bytes = col("http_headers")["content-length"].cast("long")
    declared_digest = substring_index("payload_digest", ":", -1)
    records = read_warc(spark, path, col("record_type").isin("response", "revisit"))
    return records.select(
        headers["page-id"].cast("long").alias("page_id"),
        when(is_revisit, declared_bytes)
        .otherwise(length("payload"))
        .alias("payload_bytes"),
        when(is_revisit, declared_digest)
        .otherwise(sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def _build_warc_records(pages: DataFrame, fetched_at: datetime | None) -> DataFrame:
    page_id = col("page_id")
    response_id = col("response_id")
    is_revisit = response_id.isNotNull() & ~page_id.eqNullSafe(response_id)
    timestamp = fetched_at or datetime.now(UTC)
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": lit(
            f"{timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp:%FT%TZ}"
        ),
        "WARC-Target-URI": coalesce("url", lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(response_id)),
        "Page-ID": page_id.cast("string"),
        "Refers-To-Page-ID": when(is_revisit, response_id.cast("string")),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    http_header = concat(
        lit(_HTTP_HEADER_PREFIX), length("payload").cast("string"), lit("\r\n\r\n")
    )
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    return pages.select(
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        concat(http_header.cast("binary"), stored_payload).alias("block"),
    )


def _record_id(page_id: Column) -> Column:
    """Derive a UUID from the page id and payload digest, so a revisit can reference its response."""
    hex_digest = md5(concat_ws(":", page_id, "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")
