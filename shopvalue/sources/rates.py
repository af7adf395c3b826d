"""Exchange rate from stored rate-service documents.

The batch job converts spend from pounds to euros. Instead of calling a web service
at run time, the answers of the service are stored as JSON text, one document per
fetch. The rate is taken from the latest GBP document only; if that document is
unusable (not JSON, no EUR entry, a null or non-positive number) the job falls back
to a fixed rate rather than to an older document. The same rule gives the rate that was
known at any earlier time, from the documents fetched until then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopvalue.operators.arrival import prior_max

# Rate used when no usable document exists.
DEFAULT_EUR_RATE = 1.16

# Variant types that are JSON numbers (a quoted "1.1" or true is not a rate).
NUMERIC_VARIANT = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def rate_from_payload(payload: Column, quote: str = "EUR") -> Column:
    """The positive JSON number stored at ``rates.<quote>`` of a payload, else null.

    The payload is parsed into a VARIANT; text that is not JSON (an HTML error page,
    a truncated document) gives null, as do a missing entry, a JSON null, a string
    or a boolean.
    """
    # The parser ignores what follows a complete value. Inside a list and inside an object
    # only a single whole value fits, so text behind it spoils at least one of them.
    alone = (
        F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"value":'), payload, F.lit("}"))).isNotNull()
    )
    doc = F.when(alone, F.try_parse_json(payload))
    path = f"$.rates.{quote}"
    kind = F.schema_of_variant(F.try_variant_get(doc, path, "variant"))
    number = F.try_variant_get(doc, path, "double")
    return F.when(kind.rlike(NUMERIC_VARIANT) & (number > 0), number)


def documents_of(documents: DataFrame, base: str) -> DataFrame:
    """Documents whose base currency is ``base``, ignoring case and surrounding spaces."""
    return documents.where(F.upper(F.trim(F.col("base"))) == base.upper())


def exchange_rate(
    documents: DataFrame,
    base: str = "GBP",
    quote: str = "EUR",
    default: float = DEFAULT_EUR_RATE,
) -> DataFrame:
    """One row, column ``rate``: the quote rate of the latest ``base`` document, or ``default``.

    Candidates are documents whose ``base`` equals ``base`` ignoring case and
    surrounding spaces; the latest is chosen by ``fetched_at``, ties to the highest
    ``doc_id``. The pick is a single global ``max_by`` aggregate, so the documents
    are reduced with partial aggregation and never gathered in one place.
    """
    candidates = documents_of(documents, base)
    latest = candidates.agg(
        F.max_by(F.col("payload"), F.struct("fetched_at", "doc_id")).alias("payload"),
        F.count(F.lit(1)).alias("candidates"),
    )
    rate = F.when(F.col("candidates") > 0, rate_from_payload(F.col("payload"), quote))
    return latest.select(F.coalesce(rate, F.lit(float(default))).alias("rate"))


def exchange_rate_value(documents: DataFrame, **kwargs) -> float:
    """The picked rate as a Python float (one scalar reaches the driver)."""
    return float(exchange_rate(documents, **kwargs).first()["rate"])


def rates_as_of(
    rows: DataFrame,
    time_col: str,
    documents: DataFrame,
    base: str = "GBP",
    quote: str = "EUR",
    default: float = DEFAULT_EUR_RATE,
    **kwargs,
) -> DataFrame:
    """Add ``rate``: what :func:`exchange_rate` gives over the documents fetched by ``time_col``.

    ``time_col`` is a zoneless time, read as UTC, and never null; a document fetched at that
    very moment counts. The latest document of every moment comes from one distributed running
    maximum over all times, so no time is compared with all documents; ``kwargs`` go to
    :func:`shopvalue.operators.arrival.prior_max`.
    """
    rates = documents_of(documents, base).groupBy(F.unix_micros("fetched_at").alias("fetched"))
    payload = F.max_by("payload", "doc_id")
    rates = rates.agg(F.coalesce(rate_from_payload(payload, quote), F.lit(float(default))).alias("rate"))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    # A running maximum leaves out its own moment, so sales look back from just after theirs.
    after = F.timestamp_diff("MICROSECOND", epoch, F.col(time_col)) + 1
    sales = rows.select(after.alias("moment"), F.lit(None).cast("long").alias("fetched"))
    moments = sales.union(rates.select("fetched", "fetched"))
    latest = prior_max(moments, "moment", "fetched", "fetched", **kwargs).where(F.col("fetched").isNotNull())
    found = latest.join(rates, "fetched").select("moment", "rate")
    rated = rows.withColumn("moment", after).join(found, "moment", "left").drop("moment")
    return rated.withColumn("rate", F.coalesce("rate", F.lit(float(default))))
