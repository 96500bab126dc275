"""Parse raw input lines into readings and report a rejection reason for each invalid line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, count, expr, size, when

from wearwatch.operators.keyed import get_latest_per_key
from wearwatch.schema import CHANNELS, READING_KEY

FIELD_COUNT = len(READING_KEY) + len(CHANNELS)

# Line format patterns. Possessive quantifiers keep matching linear on very long lines.
_SEPARATOR = r"[ \t\r]"
_FIELD = r"[^ \t\r]++"
_KEY_FIELDS = rf"\A{_SEPARATOR}*+[0-9]{{1,18}}+{_SEPARATOR}++[0-9]{{1,9}}+(?!{_FIELD})"
_NUMBER = (
    r"(?:[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+|[nN][aA][nN])"
)

# Fast path: nearly all numbers have this form, which is cheap to match and cannot overflow.
_PLAIN_NUMBER = r"-?+[0-9]{1,99}+\.?+[0-9]{0,99}+"


def _matches_line_format(number_pattern: str) -> Column:
    return col("line_text").rlike(
        rf"{_KEY_FIELDS}(?:{_SEPARATOR}++{number_pattern}){{0,{len(CHANNELS)}}}+{_SEPARATOR}*+\z"
    )


def _split_fields() -> Column:
    """Split `line_text` into fields. Normalizing separators to a single character avoids a regex split."""
    return expr(
        "array_remove(split(replace(replace(line_text, chr(9), ' '), chr(13), ' '), ' '), '')"
    )


def _parse_channel_values(fields: Column) -> Column:
    return F.slice(fields, len(READING_KEY) + 1, len(CHANNELS)).try_cast(
        "array<double>"
    )


def _is_blank() -> Column:
    """Return whether `line_text` contains no fields."""
    return ~col("line_text").rlike(_FIELD)


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add a `verdict` column: 'valid', 'blank', or the first failed check of 'field_count', 'bad_key' and 'bad_number'."""
    has_overflow = arrays_overlap(
        _parse_channel_values(_split_fields()),
        expr("array(double('inf'), double('-inf'))"),
    )
    verdict = (
        when(_matches_line_format(_PLAIN_NUMBER), "valid")
        .when(_is_blank(), "blank")
        .when(
            ~size(_split_fields()).between(len(READING_KEY), FIELD_COUNT), "field_count"
        )
        .when(~col("line_text").rlike(_KEY_FIELDS), "bad_key")
        .when(_matches_line_format(_NUMBER) & ~has_overflow, "valid")
        .otherwise("bad_number")
    )
    return lines_df.withColumn("verdict", verdict)


def parse_valid_readings(validated_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse each valid line into a typed reading, followed by `keep_cols`. NaN and missing trailing fields become null."""
    fields_df = validated_df.filter("verdict = 'valid'").select(
        *keep_cols, _split_fields().alias("fields")
    )
    return fields_df.withColumn(
        "numbers", _parse_channel_values(col("fields"))
    ).selectExpr(
        "try_cast(get(fields, 0) AS bigint) AS unit_id",
        "try_cast(get(fields, 1) AS int) AS cycle",
        *(
            f"nanvl(get(numbers, {i}), NULL) AS {channel}"
            for i, channel in enumerate(CHANNELS)
        ),
        *keep_cols,
    )


def get_latest_delivered_readings(validated_df: DataFrame) -> DataFrame:
    """Return the last delivered valid reading per unit and cycle, with the number of valid `deliveries`."""
    readings_df = parse_valid_readings(validated_df, "line_id", "file_name")
    return get_latest_per_key(
        readings_df, READING_KEY, ["line_id"], count("*").alias("deliveries")
    )


def get_invalid_lines(validated_df: DataFrame) -> DataFrame:
    """Return lines that are neither valid nor blank, with their source location and rejection reason."""
    rejected_df = validated_df.filter(
        "verdict NOT IN ('valid', 'blank')"
    ).withColumnRenamed("verdict", "reason")
    field_count = size(_split_fields()).alias("field_count")
    return rejected_df.select(
        "line_id", "file_name", "line_no", "line_text", field_count, "reason"
    )


def count_lines(validated_df: DataFrame) -> DataFrame:
    """Count the total, blank, valid and rejected lines in each file."""
    return validated_df.groupBy("file_name").agg(
        expr("count(*) AS total_lines"),
        expr("count_if(verdict = 'blank') AS blank_lines"),
        expr("count_if(verdict = 'valid') AS valid_lines"),
        expr("count_if(verdict NOT IN ('valid', 'blank')) AS rejected_lines"),
    )
