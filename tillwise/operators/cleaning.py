"""Parse raw invoice lines and split them into valid and rejected rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillwise.functions.fields import (
    ISO,
    is_missing,
    parse_timestamp_ntz,
    parse_integer,
    parse_price,
)
from tillwise.schemas import RAW_FIELDS

# Maps each non-text field to the column that holds its parsed value.
_TYPED_COLUMNS = {
    name: f"{name}_value"
    for name in ("quantity", "invoicedate", "price", "customer_id")
}


def _invalid_field_names(conditions: Mapping[str, Column]) -> Column:
    return concat_ws(
        ",", *(when(is_invalid, name) for name, is_invalid in conditions.items())
    )


def validate_lines(raw_df: DataFrame, date_format: Column | str = ISO) -> DataFrame:
    """Add the parsed columns and a ``clean`` flag that is true if all eight fields are valid."""
    parsed_values = struct(
        parse_integer(col("quantity"), "int").alias(_TYPED_COLUMNS["quantity"]),
        parse_timestamp_ntz(col("invoicedate"), date_format).alias(
            _TYPED_COLUMNS["invoicedate"]
        ),
        parse_price(col("price")).alias(_TYPED_COLUMNS["price"]),
        parse_integer(col("customer_id"), "bigint").alias(
            _TYPED_COLUMNS["customer_id"]
        ),
    )
    # The generator blocks predicate pushdown on the parsed values, so each field is parsed once.
    parsed_df = raw_df.select("*", inline(array(parsed_values)))
    is_valid = lit(True)
    for name in RAW_FIELDS:
        is_text = name not in _TYPED_COLUMNS
        is_valid &= (
            ~is_missing(col(name)) if is_text else col(_TYPED_COLUMNS[name]).isNotNull()
        )
    return parsed_df.withColumn("clean", is_valid)


def has_parseable_date(validated_df: DataFrame) -> bool:
    """Return whether at least one line has a parseable invoice date."""
    return not validated_df.where(isnotnull(_TYPED_COLUMNS["invoicedate"])).isEmpty()


def accepted_lines(validated_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return valid lines with typed columns, including returns, zero-price items and duplicates."""
    return validated_df.where("clean").select(
        "src_order",
        *extra_columns,
        *(col(_TYPED_COLUMNS.get(name, name)).alias(name) for name in RAW_FIELDS),
    )


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return invalid lines with their raw values, rejection reason and invalid field names."""
    is_malformed = (
        col("malformed") if "malformed" in validated_df.columns else lit(False)
    )
    missing = {name: is_missing(col(name)) for name in RAW_FIELDS}
    unparseable = {
        name: ~missing[name] & isnull(column) for name, column in _TYPED_COLUMNS.items()
    }
    reason = when(is_malformed, "malformed").when(
        col("missing_fields") != "", "missing"
    )
    return (
        validated_df.where(~col("clean"))
        .withColumn(
            "missing_fields",
            when(is_malformed, "").otherwise(_invalid_field_names(missing)),
        )
        .withColumn("unreadable_fields", _invalid_field_names(unparseable))
        .withColumn("reason", reason.otherwise("unreadable"))
        .drop("clean", "malformed", *_TYPED_COLUMNS.values())
    )


def clean_lines(raw_df: DataFrame, date_format: str = ISO) -> DataFrame:
    """Parse lines and drop those with a missing or unparseable field. Supports streaming input."""
    return accepted_lines(validate_lines(raw_df, date_format))
