"""Readers for the raw review feed: JSON Lines in plain or gzip files."""

from functools import cache
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    size,
    struct,
    substr,
    to_json,
    trim,
    try_element_at,
    try_url_decode,
    url_decode,
    when,
    zeroifnull,
)

from starsift.functions import json_lines
from starsift.sources import files

# Maps each JSON field to its target column name and data type.
FEED_FIELDS = {
    "reviewerID": ("reviewer_id", "string"),
    "asin": ("asin", "string"),
    "reviewText": ("review_text", "string"),
    "summary": ("summary", "string"),
    "overall": ("overall", "double"),
    "helpful": ("helpful", "array<bigint>"),
    "reviewTime": ("review_time", "string"),
    "unixReviewTime": ("unix_review_time", "bigint"),
    "verified": ("verified", "string"),
    "title": ("title", "string"),
}
REQUIRED_FIELDS = (
    "reviewerID",
    "asin",
    "reviewText",
    "reviewTime",
    "unixReviewTime",
    "overall",
)

LARGE_GZIP_BYTES = 64 * 1024 * 1024

# When a file is split into chunks, those after the first are stored in numbered folders with this prefix.
CHUNK_FOLDER_PREFIX = "piece-"

_ESCAPED_NAME_PREFIX = "escaped~"


def escape_file_name(name: str) -> str:
    """Escape a source file name if Spark cannot read it as is. The readers in this module unescape it."""
    if "/" in name:
        raise ValueError(f"{name!r} is not a plain file name")
    is_readable = (
        files.is_visible(name)
        and ":" not in name
        and not name.startswith(_ESCAPED_NAME_PREFIX)
    )
    return name if is_readable else _ESCAPED_NAME_PREFIX + quote(name)


def read_lines(
    spark: SparkSession, path: str, large_gzip_bytes: int = LARGE_GZIP_BYTES
) -> DataFrame:
    """Read a file, or a folder recursively, as one row per line with ``source_file`` and ``line_text``.

    Gzip is not splittable, so each gzip file is decompressed by a single task. Lines from large ones are rebalanced
    immediately so that parsing and writing, which cost far more, run in parallel. Other files are not shuffled.
    """
    text_df = spark.read.text(path, recursiveFileLookup=True)
    is_gzip = col("_metadata.file_name").endswith(".gz")
    is_large = is_gzip & (col("_metadata.file_size") > large_gzip_bytes)
    return _with_source_file(text_df.where(~is_large)).union(
        _with_source_file(text_df.where(is_large)).hint("rebalance")
    )


def read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with an additional ``place`` struct, a sort key for their original order within each file."""
    chunk_no = regexp_extract(
        "_metadata.file_path", f"/{CHUNK_FOLDER_PREFIX}([0-9]+)/[^/]*$", 1
    ).try_cast("bigint")
    position = struct(
        zeroifnull(chunk_no),
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    return _with_source_file(
        spark.read.text(path, recursiveFileLookup=True), position.alias("place")
    )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream ``source_file`` and ``line_text`` from files as they arrive in a folder or its subfolders."""
    return _with_source_file(spark.readStream.text(folder, recursiveFileLookup=True))


def parse_reviews(lines_df: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Parse ``line_text`` into the feed's columns and ``corrupt_line``. Only empty or all-space lines are dropped.

    A value that does not match its column type becomes null without affecting the rest of the record. A line that
    is not a single JSON object yields a record of nulls with the raw text in ``corrupt_line``. With
    ``keep_unknown``, fields outside the schema are kept as strings in the ``extra_fields`` map, and their JSON
    types in ``extra_types``.
    """
    line = col("line_text")
    schema_ddl = ", ".join(
        f"{name} {'variant' if data_type.startswith('array') else 'string'}"
        for name, (_, data_type) in FEED_FIELDS.items()
    )
    parsed_df = (
        lines_df.where(trim(line) != "")
        .withColumn("_record", json_lines.parse_object(line, schema_ddl))
        .withColumns(_record_columns())
    )
    if keep_unknown:
        unknown = F.filter(
            json_lines.parse_object_entries(line),
            lambda entry: ~entry["key"].isin(*FEED_FIELDS),
        )
        types = F.filter(
            json_lines.infer_field_types(line),
            lambda entry: ~entry["field_name"].isin(*FEED_FIELDS),
        )
        parsed_df = parsed_df.withColumn("extra_fields", map_from_entries(unknown))
        parsed_df = parsed_df.withColumn(
            "extra_types", when(size("extra_fields") > 0, map_from_entries(types))
        )
    return parsed_df.drop("line_text", "_record")


def read_reviews(
    spark: SparkSession, path: str, keep_unknown: bool = False
) -> DataFrame:
    """Read one record per line from a JSON file or folder, in a single pass with the declared schema."""
    return parse_reviews(read_lines(spark, path), keep_unknown)


def unknown_fields(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode non-null unknown fields into ``field_name``, ``json_value`` and, for strings, ``text_value``."""
    if "extra_fields" not in df.columns:
        null_map = lit(None).cast("map<string,string>")
        df = df.withColumns({"extra_fields": null_map, "extra_types": null_map})
    fields_df = df.select(
        *passthrough_cols,
        "extra_types",
        explode("extra_fields").alias("field_name", "value"),
    )
    text = when(try_element_at("extra_types", "field_name") == "string", col("value"))
    json_array = to_json(array("value"))
    as_json = when(
        text.isNotNull(), json_array.substr(lit(2), length(json_array) - 2)
    ).otherwise(col("value"))
    fields_df = fields_df.where("value IS NOT NULL")
    return fields_df.select(
        *passthrough_cols,
        "field_name",
        text.alias("text_value"),
        as_json.alias("json_value"),
    )


def _with_source_file(df: DataFrame, *extra_cols: Column) -> DataFrame:
    # Spark percent-encodes the file name but leaves plus signs unescaped.
    name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    unescaped = when(
        name.startswith(_ESCAPED_NAME_PREFIX),
        try_url_decode(substr(name, lit(len(_ESCAPED_NAME_PREFIX) + 1))),
    )
    return df.select(
        coalesce(unescaped, name).alias("source_file"),
        col("value").alias("line_text"),
        *extra_cols,
    )


@cache
def _record_columns() -> dict[str, Column]:
    line = col("line_text")
    record = col("_record")
    columns = {}
    for name, (column, data_type) in FEED_FIELDS.items():
        if data_type == "string":
            columns[column] = json_lines.extract_scalar_text(record[name], line, name)
        elif data_type.startswith("array"):
            columns[column] = json_lines.parse_integer_array(record[name])
        else:
            columns[column] = json_lines.number(record[name], data_type)
    return columns | {"corrupt_line": when(record.isNull(), line)}
