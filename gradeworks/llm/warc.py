"""Write pages to WARC archives with payload deduplication, and read them back."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeworks.llm.frames import settle
from gradeworks.llm.warc_source import COLUMN_TYPES, register_warc
from gradeworks.operators.joins import join_lookup
from gradeworks.storage import qualify_path

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_TYPICAL_COMPRESSION_RATIO = 4
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def read_records(
    spark: SparkSession, path: str, *columns: str, where: Column | str = "true"
) -> DataFrame:
    """Read the records under ``path`` that match ``where``, pushing predicates on header columns down to the reader.

    Pass ``columns`` to read only those columns. An unknown column name is read as the header of that name.
    """
    register_warc(spark)
    schema = ", ".join(
        f"{name} {COLUMN_TYPES.get(name, 'string')}" for name in columns or COLUMN_TYPES
    )
    partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        // _TYPICAL_COMPRESSION_RATIO
    )
    records = spark.read.load(
        qualify_path(spark, path),
        "warc",
        schema,
        partitionBytes=partition_bytes,
        pushdown=True,
    )
    # The nondeterministic filter is a pushdown barrier, so every use of the DataFrame pushes down the same predicates.
    return records.filter(where).filter(F.spark_partition_id() >= 0)


def archive_pages(
    pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0
) -> None:
    """Append one record per row of ``page_id``, ``url`` and ``html`` to the archives in ``path``.

    The payload is the full HTML in UTF-8, and ``date`` is the capture timestamp, e.g. 2025-01-31T12:00:00Z.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response record, and the others as revisit records that refer to it.

    Null html becomes an empty payload, a null url becomes ``about:blank``, and null ids sort last. Rows that
    share the smallest id are all written as responses. Empty input produces a directory with no records.
    Other columns are ignored.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.coalesce("url", F.lit("about:blank"))
    df = pages.select(
        F.col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    )
    df = df.withColumn("sha1", F.sha1("payload"))
    df = df.withColumn(
        "record_id", _record_id(F.concat_ws(" ", F.lit(date), "page_id", "sha1", "url"))
    )

    canonical_page = F.min(
        F.struct(F.col("page_id").isNull(), "page_id", "record_id", "url")
    ).alias("first")
    dedup_candidates = df.filter(F.octet_length("payload") >= min_revisit_bytes)
    payload_groups = dedup_candidates.groupBy("sha1").agg(
        canonical_page, F.count("*").alias("n")
    )
    df = join_lookup(df, settle(payload_groups.filter("n > 1").drop("n")), ["sha1"])

    is_revisit = F.col("first").isNotNull() & ~F.col("first.page_id").eqNullSafe(
        F.col("page_id")
    )
    http_head = F.format_string(_HTTP_HEAD, F.octet_length("payload")).cast("binary")
    extra_headers = {
        "Page-ID": F.col("page_id").cast("string"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
    }
    records = df.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        F.lit(date).alias("date"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), _base32(F.col("sha1"))).alias("payload_digest"),
        F.when(is_revisit, F.col("first.record_id")).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(
            F.lit(list(extra_headers)), F.array(*extra_headers.values())
        ).alias("headers"),
        F.when(is_revisit, http_head)
        .otherwise(F.concat(http_head, "payload"))
        .alias("block"),
    )
    register_warc(spark)
    records.write.save(qualify_path(spark, path), "warc", "append")


def restore_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``html`` for all pages, including revisits."""
    return _with_payload_columns(spark, path, {"html": F.col("payload").cast("string")})


def audit_pages(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`restore_pages`, but return the stored payload's size and base32 SHA-1 instead of the HTML."""
    audit_cols = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha1("payload"),
    }
    return _with_payload_columns(spark, path, audit_cols).withColumn(
        "payload_digest", _base32(F.col("payload_digest"))
    )


def _with_payload_columns(
    spark: SparkSession, path: str, derived_cols: dict[str, Column]
) -> DataFrame:
    """Read pages with columns derived from their payloads.

    A revisit takes those columns from the response it references, with that page's id in ``refers_to``.
    """

    def read_by_type(record_type: str, *columns: str) -> DataFrame:
        type_filter = F.col("record_type") == record_type
        df = read_records(
            spark,
            path,
            "page_id",
            "target_uri",
            "record_type",
            *columns,
            where=type_filter,
        )
        return df.withColumn(
            "page_id", F.col("page_id").cast("long")
        ).withColumnRenamed("target_uri", "url")

    responses = settle(
        read_by_type("response", "record_id", "payload")
        .withColumns(derived_cols)
        .drop("payload")
    )
    revisits = settle(
        read_by_type("revisit", "refers_to").withColumnRenamed("refers_to", "record_id")
    )
    revisited = responses.join(
        revisits.select("record_id").distinct().hint("merge"), "record_id", "left_semi"
    )
    originals = revisited.selectExpr(
        "record_id", "page_id AS refers_to", *derived_cols
    ).dropDuplicates(["record_id"])
    resolved = join_lookup(revisits, settle(originals), ["record_id"])
    return resolved.unionByName(responses, allowMissingColumns=True).drop("record_id")


def _record_id(name: Column) -> Column:
    """Build a deterministic name-based UUID, so a retried task writes the same id."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(sha1_hex: Column) -> Column:
    """Convert a 40-digit hex digest to base32, mapping every 10 hex digits to 8 base32 digits."""
    groups = (
        F.lpad(F.conv(F.substring(sha1_hex, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    return F.translate(
        F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32_DIGITS
    )
