"""Stored HTTP responses of the market and economic feeds.

Each row of a responses table is one fetch: ``response_id, source, series_id, endpoint, fetched_at,
status, body``. Bodies are decoded by executors in parallel; only small per-series picks are
shuffled. The functions here replace the single-process HTTP clients: a fetch loop lands
responses, and every report reads them from the table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.functions.documents import document_key, has_value, parse_document
from seriesmart.functions.numeric import to_number
from seriesmart.functions.time import epoch_millis, timestamp_literal, utc_date

# The key each feed's body must carry to be usable.
RESPONSE_KEYS = {
    "market_chart": "prices",
    "series_observations": "observations",
    "global": "data",
}

RESPONSE_COLUMNS = ["response_id", "source", "series_id", "endpoint", "fetched_at", "status", "body"]

# The stored envelope of one fetch, as a fetcher lands it.
RESPONSE_SCHEMA = (
    "response_id BIGINT, source STRING, series_id STRING, endpoint STRING, fetched_at TIMESTAMP, status INT, "
    "body STRING"
)


LINE_TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def read_responses(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Scan stored responses landed as Parquet or as JSON Lines envelopes (one fetch per line).

    JSON envelopes are read with the declared schema, so no inference pass runs and the body stays
    the raw text it was fetched as; timestamps are ISO-8601 text with an offset. This scan fails on a
    broken line; to set such lines aside, load the files with ``plans.feeds.load_response_files``.
    """
    if file_format == "json":
        reader = spark.read.schema(RESPONSE_SCHEMA).option("mode", "FAILFAST")
        return reader.option("timestampFormat", LINE_TIMESTAMPS).json(path)
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)


def read_response_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of landed JSON envelopes with the ``file`` it is from.

    ``broken_line`` holds the whole text of a line that is not one complete envelope, and is NULL for all
    others. The columns of a broken line may hold what was read of it before the fault.
    """
    reader = spark.read.schema(f"{RESPONSE_SCHEMA}, broken_line STRING").option("timestampFormat", LINE_TIMESTAMPS)
    lines = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "broken_line").option("lineSep", "\n")
    return lines.json(path).withColumn("file", F.col("_metadata.file_path"))


def with_document(responses: DataFrame) -> DataFrame:
    """Add ``document``, the parsed body (NULL when the body is not one valid JSON value)."""
    return responses.withColumn("document", parse_document("body"))


def _has_source_key(source: Column, document: Column) -> Column:
    check = None
    for name, key in RESPONSE_KEYS.items():
        present = has_value(document, f"$.{key}")
        check = F.when(source == name, present) if check is None else check.when(source == name, present)
    return check.otherwise(F.lit(False))


def response_verdict(status: Column, body: Column, document: Column, source: Column) -> Column:
    """Why a response is unusable, or 'ok'. The first rule that applies wins.

    http_error: status 400 or more; no_content: any other status than 200, or an empty body;
    bad_json: not one valid JSON value; missing_key: the source's key is absent or null.
    """
    return (
        F.when(status >= 400, F.lit("http_error"))
        .when((status != 200) | body.isNull() | (body == ""), F.lit("no_content"))
        .when(document.isNull(), F.lit("bad_json"))
        .when(~F.coalesce(_has_source_key(source, document), F.lit(False)), F.lit("missing_key"))
        .otherwise(F.lit("ok"))
    )


def validate_responses(responses: DataFrame, keep_document: bool = False) -> DataFrame:
    """Classify every response; a map-only step with no shuffle.

    Returns the stored columns plus ``verdict`` (and ``document`` when asked for).
    """
    parsed = with_document(responses)
    verdict = response_verdict(F.col("status"), F.col("body"), F.col("document"), F.col("source"))
    out = parsed.withColumn("verdict", verdict)
    return out if keep_document else out.drop("document")


def split_validated(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejects): ok responses as stored, and the others as stored plus their verdict."""
    validated = validate_responses(responses)
    accepted = validated.where(F.col("verdict") == "ok").drop("verdict")
    rejects = validated.where(F.col("verdict") != "ok")
    return accepted, rejects


def raise_on_http_error(responses: DataFrame) -> DataFrame:
    """Raising policy: evaluating the frame fails if any row has status 400 or more."""
    failed = F.raise_error(
        F.concat(F.lit("response "), F.col("response_id").cast("string"), F.lit(" failed with HTTP "),
                 F.col("status").cast("string"))
    )
    return responses.withColumn("status", F.when(F.col("status") >= 400, failed.cast("int")).otherwise(F.col("status")))


def _newest_first(columns: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in columns])


def latest_usable_responses(responses: DataFrame, as_of: datetime, source: str | None = None) -> DataFrame:
    """Per (source, series_id), the newest ok response fetched at or before ``as_of``.

    Ties on ``fetched_at`` go to the larger ``response_id``. The pick is an aggregation with
    map-side partial results, so a heavily fetched series does not load one task. Returns
    ``source, series_id, response_id, fetched_at, status, document``.
    """
    candidates = responses.where(F.col("fetched_at") <= timestamp_literal(as_of))
    if source is not None:
        candidates = candidates.where(F.col("source") == F.lit(source))
    usable = validate_responses(candidates, keep_document=True).where(F.col("verdict") == "ok")
    return _pick_newest(usable)


def _pick_newest(rows: DataFrame) -> DataFrame:
    payload = F.struct("response_id", "fetched_at", "status", "document")
    picked = rows.groupBy("source", "series_id").agg(
        F.max_by(payload, _newest_first(["fetched_at", "response_id"])).alias("pick")
    )
    return picked.select("source", "series_id", "pick.*")


def latest_response(responses: DataFrame, source: str, series_id: str, as_of: datetime,
                    required: bool = False) -> DataFrame:
    """The newest response of one series at or before ``as_of``, whatever its status.

    The pick runs on the stored columns, and only the picked body is parsed. Returns at most one
    row: ``source, series_id, response_id, fetched_at, status, body, document, verdict``. With
    ``required`` there is always exactly one row; when no response exists its stored columns are
    NULL and its verdict is 'no_content', so a caller that checks the verdict fails in the same plan.
    """
    candidates = responses.where(
        (F.col("source") == F.lit(source))
        & (F.col("series_id") == F.lit(series_id))
        & (F.col("fetched_at") <= timestamp_literal(as_of))
    )
    payload = F.struct("response_id", "fetched_at", "status", "body")
    newest = F.max_by(payload, _newest_first(["fetched_at", "response_id"])).alias("pick")
    if required:
        picked = candidates.agg(newest).select(
            F.lit(source).alias("source"), F.lit(series_id).alias("series_id"), "pick.*")
    else:
        picked = candidates.groupBy("source", "series_id").agg(newest).select("source", "series_id", "pick.*")
    return validate_responses(picked, keep_document=True)


def decode_price_pairs(responses: DataFrame) -> DataFrame:
    """One row per ``[epoch_ms, price]`` pair of a market-chart document, in array order.

    Adds ``pos`` (0-based array position), ``ts``, ``day`` (its UTC date) and ``price`` and drops the
    document. A missing or null ``prices`` key gives no rows.
    """
    pairs = document_key("document", "$.prices", "array<array<double>>")
    exploded = responses.select(
        *[c for c in responses.columns if c not in ("document", "body")],
        F.posexplode(pairs).alias("pos", "pair"),
    )
    ts = epoch_millis(F.get(F.col("pair"), 0))
    return (
        exploded.withColumn("pos", F.col("pos").cast("long"))
        .withColumn("ts", ts)
        .withColumn("day", utc_date(F.col("ts")))
        .withColumn("price", F.get(F.col("pair"), 1))
        .drop("pair")
    )


def decode_observations(responses: DataFrame) -> DataFrame:
    """One row per element of an economic document's ``observations`` array.

    Adds ``pos``, ``date`` (text as given), ``value_text`` and ``value`` (DOUBLE, NULL for
    non-numbers, the row kept) and drops the document. Extra element fields are ignored.
    """
    elements = document_key("document", "$.observations", "array<struct<date:string,value:string>>")
    exploded = responses.select(
        *[c for c in responses.columns if c not in ("document", "body")],
        F.posexplode(elements).alias("pos", "element"),
    )
    return (
        exploded.withColumn("pos", F.col("pos").cast("long"))
        .withColumn("date", F.col("element.date"))
        .withColumn("value_text", F.col("element.value"))
        .withColumn("value", to_number(F.col("element.value")))
        .drop("element")
    )


def decode_share_snapshot(responses: DataFrame) -> DataFrame:
    """Read the bitcoin and tether market shares of a global document, NULL when missing."""
    shares = "$.data.market_cap_percentage"
    return responses.withColumn("btc_dominance", document_key("document", f"{shares}.btc", "double")).withColumn(
        "usdt_dominance", document_key("document", f"{shares}.usdt", "double")
    )
