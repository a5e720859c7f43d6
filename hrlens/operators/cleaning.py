"""Cleaning and validation of tables loaded from CSV text.

The steps run in a fixed order -- missing-value tokens, string cleaning, dates,
numbers -- as chained projections: no shuffle, and every expression stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hrlens.functions.dates import parse_lenient_date
from hrlens.functions.text import MISSING_TOKENS, clean_string, nullify_token, parse_number
from hrlens.schemas import column_for_header, normalized_header

# Columns read as dates wherever a table has them.
DATE_COLUMNS = ["hire_date", "start_date", "end_date", "date_of_birth", "exit_date", "last_promotion_date"]

# Columns read as numbers wherever a table has them (names as normalize_headers gives them).
NUMERIC_COLUMNS = [
    "employee_count",
    "salary",
    "avg_salary",
    "min_salary",
    "max_salary",
    "median_salary",
    "tenure",
    "growth_%",
    "turnover_rate_(%)",
    "average_salary",
    "avg_experience_(years)",
    "age",
    "performance_rating",
    "bonus",
    "compensation",
    "fte",
]


def _text_columns(df: DataFrame, columns: list[str] | None) -> list[str]:
    wanted = columns if columns is not None else df.columns
    types = dict(df.dtypes)
    return [c for c in wanted if c in types and types[c] == "string"]


def _replace(df: DataFrame, new: dict[str, Column]) -> DataFrame:
    return df.select(*[new[c].alias(c) if c in new else F.col(f"`{c}`") for c in df.columns])


def normalize_header_expr(header: Column) -> Column:
    """Header text to column name: trimmed, lower case, each space replaced by '_'."""
    return F.regexp_replace(F.lower(F.trim(header)), " ", "_")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Renames every column as normalize_header_expr does; punctuation stays ('growth_%')."""
    return df.toDF(*[normalized_header(c) for c in df.columns])


def nullify_tokens(df: DataFrame, columns: list[str] | None = None, tokens: list[str] | None = None) -> DataFrame:
    """Whole values that are missing-data tokens become NULL in the text columns."""
    tokens = tokens if tokens is not None else MISSING_TOKENS
    return _replace(df, {c: nullify_token(F.col(f"`{c}`"), tokens) for c in _text_columns(df, columns)})


def clean_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Trims white space, deletes double quotes and maps leftover None/<NA> to NULL."""
    return _replace(df, {c: clean_string(F.col(f"`{c}`")) for c in _text_columns(df, columns)})


def parse_dates(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Text date columns read as day-month-year or ISO dates; unreadable text becomes NULL."""
    wanted = columns if columns is not None else DATE_COLUMNS
    return _replace(df, {c: parse_lenient_date(F.col(f"`{c}`")) for c in _text_columns(df, wanted)})


def coerce_numerics(df: DataFrame, extra_columns: list[str] | None = None) -> DataFrame:
    """Text number columns read as doubles after removing '$' and ','; other text becomes NULL."""
    wanted = sorted(set(NUMERIC_COLUMNS) | set(extra_columns or []))
    return _replace(df, {c: parse_number(F.col(f"`{c}`")) for c in _text_columns(df, wanted)})


def clean_table(
    df: DataFrame,
    date_columns: list[str] | None = None,
    numeric_columns: list[str] | None = None,
) -> DataFrame:
    """Token nulling, string cleaning, date parsing and number coercion, in that order."""
    out = nullify_tokens(df)
    out = clean_strings(out)
    out = parse_dates(out, date_columns)
    return coerce_numerics(out, numeric_columns)


def validate_report(
    df: DataFrame,
    columns: list[str],
    numeric: list[str] | None = None,
    dates: list[str] | None = None,
) -> DataFrame:
    """Per checked column: present, row count, NULL count and unreadable count.

    ``df`` holds text after string cleaning. A value is unreadable when it is not
    NULL but date parsing (for ``dates``) or number coercion (for ``numeric``)
    turns it into NULL; text columns have 0 unreadable values. An absent column
    has NULL counts. One aggregation pass computes every count; no line fails.
    """
    numeric = numeric or []
    dates = dates or []
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, name in enumerate(columns):
        if name not in df.columns:
            continue
        value = F.col(f"`{name}`")
        if name in dates:
            parsed = parse_lenient_date(value.cast("string"))
        elif name in numeric:
            parsed = parse_number(value.cast("string"))
        else:
            parsed = None
        aggs.append(F.count_if(value.isNull()).alias(f"_null_{i}"))
        invalid = F.count_if(value.isNotNull() & parsed.isNull()) if parsed is not None else F.lit(0).cast("long")
        aggs.append(invalid.alias(f"_bad_{i}"))
    counted = df.agg(*aggs)
    entries = []
    for i, name in enumerate(columns):
        present = name in df.columns
        entries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(present).alias("present"),
                F.col("_rows").cast("long").alias("row_count"),
                (F.col(f"_null_{i}") if present else F.lit(None)).cast("long").alias("null_count"),
                (F.col(f"_bad_{i}") if present else F.lit(None)).cast("long").alias("invalid_count"),
            )
        )
    return counted.select(F.inline(F.array(*entries)))


def adopt_columns(df: DataFrame, expected: list[str]) -> DataFrame:
    """Renames the leading columns to ``expected`` when any expected name is missing.

    A frame with fewer columns than expected cannot be adopted and raises.
    """
    if all(name in df.columns for name in expected):
        return df
    if len(df.columns) < len(expected):
        raise ValueError(f"need at least {len(expected)} columns ({', '.join(expected)}), got {len(df.columns)}")
    return df.toDF(*expected, *df.columns[len(expected) :])


def drop_incomplete(df: DataFrame, required: list[str]) -> DataFrame:
    """Rows with a value in every required column; nothing merged or deduplicated."""
    return df.na.drop(how="any", subset=required)


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Casts the columns present in ``schema`` to its types (text that does not fit gives NULL)."""
    types = {f.name: f.dataType for f in schema.fields}
    return df.select(
        *[
            (F.col(f"`{c}`").try_cast(types[c]) if c in types else F.col(f"`{c}`")).alias(c)
            for c in df.columns
        ]
    )


def report_texts(df: DataFrame, schema: T.StructType) -> DataFrame:
    """A report read back as text under its own column names, its values cleaned as ``validate_report`` expects."""
    renamed = df.toDF(*[column_for_header(c, schema) or c for c in df.columns])
    return renamed.select(*[clean_string(nullify_token(F.col(f"`{c}`"))).alias(c) for c in renamed.columns])


def restore_report_types(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Turns a report read back as text (headers already normalized) into its own types.

    Headers map back to the report's column names (``growth_%`` -> growth_pct).
    Date and number columns go through the cleaning rules -- missing tokens,
    trimming, lenient date or number parsing -- and are cast to the report's
    types. Text columns are kept exactly as read: the writer quoted them, so
    padding, quotes and texts such as 'N/A' are real values, not dirt.
    """
    renamed = df.toDF(*[column_for_header(c, schema) or c for c in df.columns])
    types = {f.name: f.dataType for f in schema.fields}
    out = {}
    for name in renamed.columns:
        dtype = types.get(name)
        if dtype is None or isinstance(dtype, T.StringType):
            continue
        text = clean_string(nullify_token(F.col(f"`{name}`")))
        if isinstance(dtype, T.DateType):
            out[name] = parse_lenient_date(text)
        elif isinstance(dtype, T.DoubleType):
            out[name] = parse_number(text)
        else:
            out[name] = F.coalesce(text.try_cast(dtype), parse_number(text).try_cast(dtype))
    return _replace(renamed, out)
