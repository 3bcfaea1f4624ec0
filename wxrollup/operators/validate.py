"""Decoding and validation of API reply bodies.

A reply is *accepted* when its status is 200 and its body is a JSON object
whose ``hourly.temperature_2m`` and ``hourly.precipitation`` are arrays of
numbers or nulls. Otherwise it gets exactly one reason, the first that
applies:

* ``bad_status``      status null or not 200;
* ``malformed_json``  body null, empty, not JSON, not a JSON object, or a
  series array holding an element that is neither a number nor null;
* ``missing_series``  ``hourly`` absent or not an object, or either series
  absent, null or not an array.

The body is decoded once per reply, before any keyed shuffle, with a narrow
declared schema (only the fields used; the parser skips the rest). It is
read as an element of an array that an end mark follows: the parser stops after
the first value of a text, and so would accept anything after it. Bodies without both
series, which are rare, are classified exactly through Spark's VARIANT type;
that branch is evaluated only for them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD_STATUS = "bad_status"
MALFORMED_JSON = "malformed_json"
MISSING_SERIES = "missing_series"
MISSING_CITY = "missing_city"
MISSING_DATE = "missing_date"

#: Field that marks the end of a body; no reply has it.
END = "end of reply"

_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def _decoded(body: Column, with_time: bool) -> Column:
    time_field = ", time: string" if with_time else ""
    schema = f"array<struct<hourly: struct<temperature_2m: array<double>, precipitation: array<double>{time_field}>, `{END}`: boolean>>"
    return F.from_json(_enclosed(body), schema, _OPTIONS)


def _enclosed(body: Column) -> Column:
    """The body as the first of two array elements. If the body ends the array itself, the second isn't found."""
    return F.concat(F.lit("["), body, F.lit(f',{{"{END}":true}}]'))


def _hourly(decoded: Column, name: str) -> Column:
    """A field of ``hourly`` of the decoded body, null unless the body is a single value."""
    whole = (F.size(decoded) == 2) & F.get(decoded, F.lit(1))[END]
    return F.when(whole, F.get(decoded, F.lit(0))["hourly"][name])


def _non_finite(arr: Column) -> Column:
    """True when a decoded series holds NaN or an infinity (only quoted
    ``"NaN"``-like strings or non-JSON tokens decode to those)."""
    return F.coalesce(
        F.exists(arr, lambda x: F.isnan(x) | (F.abs(x) == F.lit(float("inf")))),
        F.lit(False))


def _single(v: Column) -> Column:
    """Whether the VARIANT parse of an enclosed body holds exactly one value before the end mark."""
    return (F.size(F.try_variant_get(v, "$", "array<variant>")) == 2) & F.try_variant_get(v, f"$[1]['{END}']", "boolean")


def _exact_reason(v: Column) -> Column:
    """Exact reason for a body the typed decoder rejected (never null), from
    its VARIANT parse ``v`` (null when the body is not valid JSON)."""
    is_object = _single(v) & F.try_variant_get(v, "$[0]", "map<string,variant>").isNotNull()
    hourly_is_object = F.try_variant_get(v, "$[0].hourly", "map<string,variant>").isNotNull()

    def elements(name: str) -> Column:
        return F.try_variant_get(v, f"$[0].hourly.{name}", "array<variant>")

    def bad_elements(name: str) -> Column:
        ok = F.forall(elements(name), lambda e: F.is_variant_null(e)
                      | F.schema_of_variant(e).rlike(_NUMERIC_TYPE))
        return F.coalesce(~ok, F.lit(False))

    def missing(name: str) -> Column:
        return elements(name).isNull()

    return (F.when(v.isNull() | ~is_object, F.lit(MALFORMED_JSON))
            .when(bad_elements("temperature_2m") | bad_elements("precipitation"), F.lit(MALFORMED_JSON))
            .when(~hourly_is_object | missing("temperature_2m") | missing("precipitation"),
                  F.lit(MISSING_SERIES))
            .otherwise(F.lit(MALFORMED_JSON)))


def variant_of_rejected(body: Column, decoded: Column) -> Column:
    """The body parsed as VARIANT, only for bodies the typed decoder rejected
    (null for all others, so the parse runs just for those rows)."""
    typed = _hourly(decoded, "temperature_2m").isNotNull() & _hourly(decoded, "precipitation").isNotNull()
    return F.when(~F.coalesce(typed, F.lit(False)), F.try_parse_json(_enclosed(body)))


def body_reason(decoded: Column, variant: Column) -> Column:
    """Why a body cannot be used (null when it can), given its typed decoding
    and, for bodies that decoding rejected, its VARIANT parse."""
    t, p = _hourly(decoded, "temperature_2m"), _hourly(decoded, "precipitation")
    return (F.when(t.isNull() | p.isNull(), _exact_reason(variant))
            .when(_non_finite(t) | _non_finite(p), F.lit(MALFORMED_JSON)))


def _with_decoded(df: DataFrame, decoded: Column, body: Column) -> DataFrame:
    """Adds the decoded body as column ``__d`` and, for bodies the typed
    decoder rejected, their VARIANT parse as ``__v``; each is evaluated
    exactly once per row.

    The decoder sits in a one-element ``inline`` (a Generate): a filter on
    anything derived from it stays above the Generate, so Catalyst can
    neither evaluate the decoder a second time inside a pushed-down filter
    nor move it below a repartition that spreads the work over more tasks.
    """
    staged = df.select("*", F.inline(F.array(F.struct(decoded.alias("__d")))))
    return staged.select("*", variant_of_rejected(body, F.col("__d")).alias("__v"))


def _outcome(df: DataFrame, reason: Column, reason_name: str, with_time: bool) -> DataFrame:
    """The input columns, the reason and, when accepted, the series.

    ``reason`` is computed in a projection of its own and the series refer
    to it by name, so it is evaluated once per row.
    """
    cols = [c for c in df.columns if c not in ("__d", "__v")]
    staged = df.select(*cols, "__d", reason.alias(reason_name))
    ok = F.col(reason_name).isNull()
    series = [F.when(ok, _hourly(F.col("__d"), "temperature_2m")).alias("temperature_2m"),
              F.when(ok, _hourly(F.col("__d"), "precipitation")).alias("precipitation")]
    if with_time:
        series.append(F.when(ok, _hourly(F.col("__d"), "time")).alias("time_json"))
    return staged.select(*cols, reason_name, *series)


def decode_body(df: DataFrame, body: str = "body", with_time: bool = False) -> DataFrame:
    """Adds ``body_reason``, ``temperature_2m`` and ``precipitation`` (array<double>)
    and, when ``with_time``, ``time_json`` (the raw JSON text of ``hourly.time``).

    The arrays are null unless ``body_reason`` is null. Drops nothing.
    """
    d = _decoded(F.col(body), with_time)
    staged = _with_decoded(df, d, F.col(body))
    return _outcome(staged, body_reason(F.col("__d"), F.col("__v")), "body_reason", with_time)


def is_json(body: Column) -> Column:
    """Whether a text is exactly one JSON value; false for null and empty texts."""
    return F.coalesce(_single(F.try_parse_json(_enclosed(body))), F.lit(False))


def classify(responses: DataFrame, with_time: bool = False) -> DataFrame:
    """Adds ``reason`` (null when accepted) and the decoded series to each reply.

    The status is checked first, so bodies of failed fetches are not decoded.
    A row-wise step: it adds no shuffle.
    """
    status_ok = F.coalesce(F.col("status") == 200, F.lit(False))
    d = _decoded(F.when(status_ok, F.col("body")), with_time)
    staged = _with_decoded(responses, d, F.when(status_ok, F.col("body")))
    reason = F.when(~status_ok, F.lit(BAD_STATUS)).otherwise(body_reason(F.col("__d"), F.col("__v")))
    return _outcome(staged, reason, "reason", with_time)


def time_array(time_json: Column) -> Column:
    """``hourly.time`` as array<string>; null when absent or not an array."""
    return F.from_json(time_json, "array<string>")


def series_length(json_text: Column) -> Column:
    """Length of a raw JSON array text, null when it is not an array."""
    return F.json_array_length(json_text)
