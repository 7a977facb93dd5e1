"""Read sales exports and write human-readable results as CSV files with headers.

Spark's CSV reader applies one column order to all files and does not preserve line order. Column
order varies between export files, and the dimensions keep the *first* value seen for a key, so
exports are read as numbered text lines and parsed against each file's own header.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    element_at,
    least,
    lit,
    monotonically_increasing_id,
    size,
    split,
    transform,
    when,
)

from tillwise.functions.fields import (
    DATE_FORMATS,
    is_missing,
    normalize_name,
    parse_timestamp_ntz,
    split_csv,
    unquote,
)
from tillwise.operators.joins import join_lookup_tables
from tillwise.operators.ranking import first_per_key
from tillwise.runtime import materialize, materialize_as_parquet
from tillwise.schemas import RAW_FIELDS
from tillwise.sources import files


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's text files into the ``csv_lines`` schema, numbered by file and line.

    ``file_name`` is the relative path, since subdirectories may hold files with the same name.
    Large files are read in parallel splits. Only one row per split is sorted globally.
    """
    base_path = re.split(r"/[^/]*[*?\[{]", files.qualify_path(spark, path))[0]
    parts = split("_metadata.file_path", "/+")
    base_depth = least(lit(len(re.split("/+", base_path))), size(parts) - 1)
    lines = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file_path"),
            array_join(F.slice(parts, base_depth + 1, size(parts)), "/").alias(
                "file_name"
            ),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line_text"),
        )
    )
    splits = lines.groupBy("file_path", "split").agg(
        count("*").alias("size"), F.max("position").alias("last_position")
    )
    running_count = F.sum("size")
    last_position = col("last_position")
    export_window = Window.orderBy("file_path", "split")
    file_window = Window.partitionBy("file_path").orderBy("split")
    offsets = splits.select(
        "file_path",
        "split",
        (running_count.over(export_window) - last_position).alias("export_shift"),
        (running_count.over(file_window) - last_position).alias("file_shift"),
    )
    return lines.join(materialize_as_parquet(offsets), ["file_path", "split"]).select(
        (col("position") + col("export_shift")).alias("src_order"),
        "file_name",
        (col("position") + col("file_shift")).alias("line_no"),
        "line_text",
    )


def _parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return the field count and ``RAW_FIELDS`` positions for each file with a complete header."""
    names = transform(
        split_csv(col("line_text")), lambda name: normalize_name(unquote(name))
    )
    indices = transform(
        lit(list(RAW_FIELDS)), lambda name: array_position("names", name)
    )
    headers = lines.where(col("line_no") == 1).select(
        "file_name", "src_order", "line_text"
    )
    return (
        first_per_key(headers, "file_name", "src_order")
        .select("file_name", names.alias("names"))
        .select(
            "file_name",
            size("names").alias("width"),
            indices.cast("array<int>").alias("places"),
        )
        .where(array_min("places") > 0)
    )


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse export lines into the eight string fields, sorted by ``src_order``.

    Headers and empty lines are skipped. A line is ``malformed``, with all fields null, if its
    quoting is invalid, its field count differs from the header's, or its file has no complete
    header. Missing values become null; all other text is preserved as is.
    """
    body = lines.where((col("line_no") != 1) & (col("line_text") != ""))
    records = (
        join_lookup_tables(
            body, {"file_name": materialize_as_parquet(_parse_file_headers(lines))}
        )
        .orderBy("src_order")
        .withColumn("fields", split_csv(col("line_text")))
    )
    well_formed = coalesce(array_size("fields") == col("width"), lit(False))
    parsed = records.select(
        *lines.columns,
        (~well_formed).alias("malformed"),
        *(
            when(well_formed, element_at("fields", col("places")[index])).alias(name)
            for index, name in enumerate(RAW_FIELDS)
        ),
    )
    return parsed.withColumns(
        {name: unquote(col(name)) for name in RAW_FIELDS}
    ).withColumns(
        {name: when(~is_missing(col(name)), col(name)) for name in RAW_FIELDS}
    )


def with_date_formats(lines: DataFrame) -> DataFrame:
    """Add a ``date_format`` column with the format that parses the most dates in each file.

    Ties are broken by the order of ``DATE_FORMATS``.
    """
    dates = col("invoicedate")
    counts = array(*(count(parse_timestamp_ntz(dates, fmt)) for fmt in DATE_FORMATS))
    best_index = array_position(counts, array_max(counts)).cast("int")
    best_format = element_at(lit(list(DATE_FORMATS)), best_index).alias("date_format")
    formats = parse_export_lines(lines).groupBy("file_name").agg(best_format)
    return join_lookup_tables(lines, {"file_name": materialize_as_parquet(formats)})


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new directory as CSV files with headers, and read it back."""
    csv_options = {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.csv(path, **csv_options)
    return df.sparkSession.read.csv(path, schema=df.schema, **csv_options)
