"""Flatten the JSON responses of a catalog service into product rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    lit,
    posexplode,
    regexp_replace,
    replace,
    schema_of_variant,
    transform,
    when,
    xxhash64,
)

from aislerank.functions.text import first_image

# Parse the array first and each element separately, so a malformed element does not affect the others.
_RESPONSE_SCHEMA = "body struct<products: array<string>>, seal bigint"
_ENTRY_SCHEMA = (
    "id variant, title string, description string, category string, "
    "price variant, rating variant, stock variant, brand string, images variant"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_HTTP_OK = 200
# Matches a literal or Unicode-escaped opening brace.
_OPEN_BRACE_PATTERN = r"\{|(?<!\\)(?:\\\\)*+\\u007[bB]"


def _parse_product_list(body: Column) -> Column:
    """Return the ``products`` elements as JSON strings, or null unless the entire body is valid.

    Spark's parser ignores trailing content after the first value. To detect it, the body is wrapped in an object
    that ends with a checksum field (``seal``), which the parser only reaches if the body is exactly one value.
    """
    checksum = xxhash64(body)
    envelope = concat(
        lit('{"body":'), body, lit(',"seal":'), checksum.cast("string"), lit("}")
    )
    parsed = array(from_json(envelope, _RESPONSE_SCHEMA, _STRICT_JSON_OPTIONS))
    return get(F.filter(parsed, lambda response: response["seal"] == checksum), 0)[
        "body"
    ]["products"]


def _elements(body: Column) -> Column:
    """Explode the product array into rows of position and JSON string (null for non-object elements).

    Spark's parser returns the same text for an object and a string containing that object. It drops whitespace
    between tokens but not within strings, so a temporary space after each opening brace distinguishes the two.
    """

    def unpad_object(element: Column) -> Column:
        return when(element.startswith('{"'), replace(element, lit("{ "), lit("{")))

    return posexplode(
        transform(
            _parse_product_list(regexp_replace(body, _OPEN_BRACE_PATTERN, "$0 ")),
            unpad_object,
        )
    )


def _parse_number(value: Column) -> Column:
    """Return the variant if it is a JSON number, or null for anything else, including numeric strings."""
    return when(schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)"), value)


def _parse_integer(value: Column) -> Column:
    number = _parse_number(value)
    return when(number.try_cast("double") % 1 == 0, number.try_cast("bigint"))


def parse_feed_products(responses: DataFrame) -> DataFrame:
    """Flatten successful, valid responses into one row per product array element.

    ``entry_no`` is the element's 1-based position in its array. Missing or mistyped fields are null.
    """
    elements = responses.filter(col("status_code") == _HTTP_OK).select(
        "response_id", "fetched_at", _elements(col("body")).alias("place", "element")
    )
    entry = col("entry")
    return elements.withColumn(
        "entry", from_json("element", _ENTRY_SCHEMA, _STRICT_JSON_OPTIONS)
    ).select(
        "response_id",
        "fetched_at",
        (col("place") + 1).alias("entry_no"),
        _parse_integer(entry["id"]).alias("id"),
        "entry.title",
        "entry.description",
        "entry.category",
        _parse_number(entry["price"]).try_cast("double").alias("price"),
        _parse_number(entry["rating"]).try_cast("double").alias("rating"),
        _parse_integer(entry["stock"]).alias("stock"),
        "entry.brand",
        first_image(entry["images"].try_cast("array<string>")).alias("image_link"),
    )


def unusable_responses(responses: DataFrame) -> DataFrame:
    """Return responses that yield no product array, labeled ``failed`` (by status code) or ``unreadable``."""
    reason = when(~col("status_code").eqNullSafe(_HTTP_OK), "failed").when(
        _parse_product_list(col("body")).isNull(), "unreadable"
    )
    report = responses.select(
        "response_id", "fetched_at", "status_code", reason.alias("problem")
    )
    return report.filter(col("problem").isNotNull())


def read_product_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read products from landed JSON files that each contain one response."""
    responses = spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("response_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(_HTTP_OK).alias("status_code"),
        col("value").alias("body"),
    )
    return parse_feed_products(responses)
