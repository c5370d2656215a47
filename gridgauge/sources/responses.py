"""Parsing of saved JSON range query responses in the Prometheus HTTP API format."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    lit,
    posexplode_outer,
    sha2,
    size,
    struct,
    timestamp_seconds,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from gridgauge.functions.evaluation import expand_struct_once
from gridgauge.functions.labels import SERVICE_LABEL, UNKNOWN_LABEL
from gridgauge.functions.numbers import parse_number
from gridgauge.functions.times import MICROS_PER_SECOND, to_micros
from gridgauge.schemas import TEXT, make_schema

OK = "ok"
EMPTY = "empty"
FAILED = "failed"
UNREADABLE = "unreadable"

# Parse one nesting level at a time, keeping its elements as raw strings, so that a malformed
# element does not affect the others.
_RESPONSE_SCHEMA = "status string, data struct<result: array<string>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxStringLen", "maxNumLen", "maxNestingDepth"], str(2**31 - 1)),
}
_EPOCH_SECONDS_RANGE = [
    to_micros(limit) // MICROS_PER_SECOND for limit in (datetime.min, datetime.max)
]


def flatten_responses(responses_df: DataFrame, label: str = SERVICE_LABEL) -> DataFrame:
    """Explode `response_text` into one row per [time, value] pair, dropping the raw text.

    Adds `outcome`, the 1-based positions `series_no` and `pair_no`, `instante`, `contenedor` (the
    value of the series' `label`) and `valor`. An `unreadable`, `failed` or `empty` response
    produces a single row in which all added columns except `outcome` are null.
    """
    passthrough_cols = responses_df.drop("response_text").columns
    text = col("response_text")
    parsed_response = when(
        _is_single_json_object(text),
        from_json(text, _RESPONSE_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    parsed_series = transform(
        "answer.data.result", lambda raw: _parse_series(raw, label)
    )
    result = col("result")
    outcome = (
        when(col("answer").isNull(), UNREADABLE)
        .when(~col("answer.status").eqNullSafe("success") | result.isNull(), FAILED)
        .when(exists(result, lambda series: size(series["pairs"]) > 0), OK)
        .otherwise(EMPTY)
    )
    is_ok = col("outcome") == OK
    seconds = col("seconds")
    whole_seconds = when(seconds.between(*_EPOCH_SECONDS_RANGE), seconds.cast("long"))
    return (
        responses_df.select(
            *passthrough_cols,
            expand_struct_once(struct(parsed_response.alias("answer"))),
        )
        .select("*", expand_struct_once(struct(parsed_series.alias("result"))))
        .withColumn("outcome", outcome)
        .select(
            *passthrough_cols,
            "outcome",
            posexplode_outer(when(is_ok, result)).alias("i", "series"),
        )
        .withColumn("contenedor", col("series.service"))
        .select("*", posexplode_outer("series.pairs").alias("j", "pair"))
        .where(~is_ok | col("j").isNotNull())
        .select(
            "*",
            expand_struct_once(struct(parse_number(get("pair", 0)).alias("seconds"))),
        )
        .select(
            *passthrough_cols,
            "outcome",
            (col("i") + 1).alias("series_no"),
            (col("j") + 1).alias("pair_no"),
            timestamp_seconds(whole_seconds).alias("instante"),
            "contenedor",
            parse_number(get("pair", 1)).alias("valor"),
        )
    )


def _is_single_json_object(text: Column) -> Column:
    """Check that `text` is exactly one JSON object, with no trailing content.

    Spark ignores anything after a JSON value, so the text is wrapped in an array and followed by
    a sentinel, which must parse as the only other element. The sentinel is the text's own digest,
    which the text cannot contain.
    """
    digest = sha2(text, 256)
    wrapped_json = concat(lit("["), text, lit(',{"seal":"'), digest, lit('"}]'))
    sentinels = from_json(
        wrapped_json, "array<struct<seal: string>>", _STRICT_JSON_OPTIONS
    )["seal"]
    return text.rlike(r"\A\s*\{") & (F.slice(sentinels, 2, 2) == array(digest))


def _parse_series(raw_series: Column, label: str) -> Column:
    """Parse a series into `service` and `pairs`, going pair by pair only on a schema mismatch."""
    metric_schema = make_schema(**{label: TEXT})
    pair_schema = ArrayType(TEXT)
    series_schema = make_schema(
        metric=metric_schema, values=ArrayType(pair_schema), misshapen=TEXT
    )
    parsed_series = from_json(
        raw_series,
        series_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misshapen"},
    )

    def build_series_struct(labels: Column, pairs: Column) -> Column:
        service = coalesce(labels[label], lit(UNKNOWN_LABEL))
        return struct(service.alias("service"), pairs.alias("pairs"))

    raw_pairs = from_json(raw_series, "`values` array<string>", _STRICT_JSON_OPTIONS)[
        "values"
    ]
    fallback_series = build_series_struct(
        from_json(raw_series, make_schema(metric=metric_schema), _STRICT_JSON_OPTIONS)[
            "metric"
        ],
        transform(
            raw_pairs,
            lambda raw_pair: from_json(raw_pair, pair_schema, _STRICT_JSON_OPTIONS),
        ),
    )

    def resolve_series(parsed: Column) -> Column:
        fast_path_series = build_series_struct(parsed["metric"], parsed["values"])
        return when(parsed["misshapen"].isNull(), fast_path_series).otherwise(
            fallback_series
        )

    # Bind the series to a lambda argument so that it is parsed once rather than once per field.
    return transform(array(parsed_series), resolve_series)[0]
