"""Scoring requests: lenient parsing of JSON bodies, validation, and
summaries of request quality per day and per calling application.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``),
which keeps each value's JSON type, so a number sent as a string can be
told from a real number without any Python code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edlake import schemas
from edlake.functions.once import computed_once
from edlake.functions.text import PLAIN_DECIMAL

# Inclusive ranges of the validated numeric fields; None is unbounded.
FIELD_RANGES: dict[str, tuple[float | None, float | None]] = {
    "age": (0, 120),
    "event_hour": (0, 23),
    "event_dayofweek": (0, 6),
    "wait_time_minutes": (0, None),
}

_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _type(field: Column) -> Column:
    return F.schema_of_variant(field)


def _number(field: Column) -> Column:
    """A JSON number, or a JSON string holding plain decimal text, as a
    double; else NULL."""
    text = F.try_variant_get(field, "$", "string")
    value = (
        F.when(_type(field).rlike(_NUMERIC_TYPE), F.try_variant_get(field, "$", "double"))
        .when((_type(field) == "STRING") & text.rlike(PLAIN_DECIMAL), text.try_cast("double"))
    )
    return F.when(F.abs(value) < float("inf"), value)


def _whole(field: Column, target: str) -> Column:
    """A number (or numeric string) with a whole value, as ``target``;
    fractional values give NULL."""
    text = F.try_variant_get(field, "$", "string")
    exact = (
        F.when(_type(field).rlike(_NUMERIC_TYPE), F.try_variant_get(field, "$", "decimal(38,10)"))
        .when((_type(field) == "STRING") & text.rlike(PLAIN_DECIMAL), text.try_cast("decimal(38,10)"))
    )
    return F.when(exact == F.floor(exact), exact.try_cast(target))


def _text(field: Column) -> Column:
    return F.when(_type(field) == "STRING", F.try_variant_get(field, "$", "string"))


def parse_admission_requests(requests: DataFrame) -> DataFrame:
    """One row per request with the seven typed model fields; all NULL and
    ``body_ok`` false when the body is not a JSON object."""
    # The parser stops after the first value. Text after it can end the list or
    # the object that the body is put in, but not both.
    listed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), "body", F.lit("}")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull() & named.isNotNull()
    v = F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))
    parsed = computed_once(requests, {"_v": v})
    ok = F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT"), F.lit(False))
    parsed = computed_once(parsed, {"body_ok": ok})
    obj = F.when(F.col("body_ok"), F.col("_v"))
    fields = {
        "age": _number(_field(obj, "age")),
        "gender": _text(_field(obj, "gender")),
        "race": _text(_field(obj, "race")),
        "department_id": _whole(_field(obj, "department_id"), "bigint"),
        "event_hour": _whole(_field(obj, "event_hour"), "int"),
        "event_dayofweek": _whole(_field(obj, "event_dayofweek"), "int"),
        "wait_time_minutes": _number(_field(obj, "wait_time_minutes")),
    }
    return computed_once(parsed, fields).select("request_id", "received_at", "client", "body_ok", *fields)


def _fails(name: str) -> Column:
    c = F.col(name)
    bad = c.isNull()
    lo, hi = FIELD_RANGES.get(name, (None, None))
    if lo is not None:
        bad = bad | (c < lo)
    if hi is not None:
        bad = bad | (c > hi)
    return bad


def scoring_errors() -> Column:
    """Failing field names in the fixed field order; ['body'] alone when
    the body is not a JSON object."""
    per_field = F.filter(
        F.array(*[F.when(_fails(n), F.lit(n)) for n in schemas.SCORING_FIELDS]), lambda x: x.isNotNull()
    )
    return F.when(F.col("body_ok"), per_field).otherwise(F.array(F.lit("body")))


def validate_scoring_rows(parsed: DataFrame) -> DataFrame:
    """Parsed rows plus ``errors`` and ``valid``."""
    return parsed.withColumn("errors", scoring_errors()).withColumn("valid", F.size("errors") == 0)


def request_rejections_summary(requests: DataFrame) -> DataFrame:
    """Rejected requests per (date, failing field) with the day's total.

    Each request counts once for its day, as the field '', and once for every
    failing field, so bodies are parsed once."""
    checked = validate_scoring_rows(parse_admission_requests(requests)).where("received_at is not null")
    fields = checked.select(F.to_date("received_at").alias("request_date"), F.explode(F.array_append("errors", F.lit(""))).alias("field"))
    counts = fields.groupBy("request_date", "field").agg(F.count(F.lit(1)).alias("rejected_requests"))
    total = F.max(F.when(F.col("field") == "", F.col("rejected_requests"))).over(Window.partitionBy("request_date"))
    return counts.withColumn("total_requests", total).where("field != ''").select(
        "request_date", "field", "rejected_requests", "total_requests"
    )


def request_volume_by_client(requests: DataFrame) -> DataFrame:
    """Requests, valid requests and repeated bodies per (month, client).

    A body is repeated when a byte-identical body arrived earlier (ties in
    time broken by request id). So all requests but the first of each body are
    repeats, and counting those firsts by client and month is enough: no join
    on bodies, however common one of them is.
    """
    month = F.trunc(F.to_date("received_at"), "month").alias("month_start")
    counts = validate_scoring_rows(parse_admission_requests(requests)).groupBy(month, "client").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("valid"), 1)).alias("valid_requests"))
    arrival = F.struct("received_at", "request_id", "client")
    first = requests.groupBy("body").agg(F.min(arrival).alias("first")).select("first.*").groupBy(month, "client").agg(
        F.count(F.lit(1)).alias("bodies"))
    return counts.join(first, ["month_start", "client"], "left").select(
        "month_start", "client", "requests", "valid_requests",
        (F.col("requests") - F.coalesce("bodies", F.lit(0))).alias("repeated_bodies"))
