"""Required-field checks and schema drift detection for raw JSON files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_min,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
)

from starsift.functions import json_lines
from starsift.operators.gates import QualityGateError
from starsift.operators.joins import lookup
from starsift.sources.json_feed import FEED_FIELDS, REQUIRED_FIELDS
from starsift.sources.scratch import checkpoint


def required_fields_report(
    lines: DataFrame, required_fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Count the lines containing each required field per ``source_file``. Explicit nulls count as present."""
    field_names = lines.select(
        "source_file",
        json_lines.parse_object_entries(col("line_text"))["key"].alias("names"),
    )
    counts = [
        struct(
            lit(field).alias("field_name"),
            count_if(array_contains("names", field)).alias("lines_with_field"),
        )
        for field in required_fields
    ]
    has_all_fields = array_min("counts.lines_with_field") > 0
    return (
        field_names.groupBy("source_file")
        .agg(array(*counts).alias("counts"))
        .select("source_file", inline("counts"), has_all_fields.alias("file_passed"))
        .withColumn("present", col("lines_with_field") > 0)
        .select(
            "source_file", "field_name", "lines_with_field", "present", "file_passed"
        )
    )


def require_fields_per_file(
    lines: DataFrame, required_fields: Sequence[str] = REQUIRED_FIELDS
) -> None:
    """Raise if any file is missing a required field, listing each missing field with an example file."""
    missing_by_field = (
        required_fields_report(lines, required_fields)
        .where("NOT present")
        .groupBy("field_name")
    )
    errors = [
        f"{field} (from {file_count} of the files, such as {example_file})"
        for field, file_count, example_file in sorted(
            missing_by_field.agg(count("*"), F.min("source_file")).collect()
        )
    ]
    if errors:
        raise QualityGateError(f"Required fields are absent: {'; '.join(errors)}")


def require_feed_fields(
    lines: DataFrame, required_fields: Sequence[str] = REQUIRED_FIELDS
) -> None:
    """Raise if any required field is missing from the entire feed, listing the missing fields."""
    report = required_fields_report(
        lines.withColumn("source_file", lit("all")), required_fields
    )
    missing_fields = [row.field_name for row in report.collect() if not row.present]
    if missing_fields:
        raise QualityGateError(
            f"Required fields are absent from the feed: {', '.join(missing_fields)}"
        )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Count JSON objects by ``source_file``, top-level field and JSON type."""
    # Append a null sentinel entry to each object so a single pass counts both the objects and their fields.
    entries = array_append(json_lines.infer_field_types(col("line_text")), lit(None))
    counts = checkpoint(
        lines.select("source_file", inline(entries))
        .groupBy("source_file", "field_name", "json_type")
        .agg(count("*").alias("line_count"))
    )
    object_counts = counts.where("field_name IS NULL").selectExpr(
        "source_file", "line_count AS objects"
    )
    return lookup(
        counts.where("field_name IS NOT NULL"), object_counts, ["source_file"]
    ).select(
        *counts.columns,
        (col("line_count") / col("objects")).alias("line_share"),
        col("field_name").isin(*FEED_FIELDS).alias("is_known"),
    )
