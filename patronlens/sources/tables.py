"""Readers that enforce the declared schema on every input."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronlens.functions.dates import TimestampLike, timestamp_literal
from patronlens.functions.numbers import strict_id
from patronlens.functions.sql import quoted
from patronlens.sources.files import Files
from patronlens.sources.schemas import (
    CUSTOMER_SNAPSHOT,
    INVOICE_LINES,
    TABLES,
    Schema,
    to_ddl,
)

MULTILINE_SETTING = "spark.patronlens.csv.multiline"

# Embedded quotes are escaped by doubling, and leading and trailing whitespace is preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Source types that the Parquet reader can losslessly convert to each declared type.
_COMPATIBLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp_ntz": {"date", "timestamp"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


def _normalize_name(name: str) -> str:
    return re.sub("[ _]", "", name.lower())


def _resolve_column_names(
    source_schema: Schema, expected_schema: Schema, path: str, typed: bool
) -> list[str]:
    """Return the source name of each declared column. For example, ``Customer ID`` matches ``customer_id``."""
    by_normalized_name = {_normalize_name(name): name for name in source_schema}
    source_names = [
        name if name in source_schema else by_normalized_name.get(_normalize_name(name))
        for name in expected_schema
    ]
    errors = []
    for source_name, (name, dtype) in zip(source_names, expected_schema.items()):
        if source_name is None:
            errors.append(f"column {name} is missing")
        elif (
            typed
            and source_schema[source_name] != dtype
            and source_schema[source_name] not in _COMPATIBLE_TYPES.get(dtype, ())
        ):
            errors.append(
                f"column {name} is {source_schema[source_name]}, expected {dtype}"
            )
    if errors:
        raise SchemaError(f"Cannot read {path}: {'; '.join(errors)}.")
    return source_names


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read Parquet with a declared schema.

    The file schema is validated first, because Spark would fill a missing column with nulls and
    cleaning would then silently drop every row.
    """
    source_names = _resolve_column_names(
        dict(spark.read.parquet(path).dtypes), schema, path, typed=True
    )
    df = spark.read.schema(to_ddl(dict(zip(source_names, schema.values())))).parquet(
        path
    )
    return _rename_to_schema(df, source_names, schema)


def read_csv(
    spark: SparkSession, path: str, schema: Schema, multiline: bool | None = None
) -> DataFrame:
    """Read well-formed CSV files that share one header. A malformed value fails the job.

    Integers may have the ``.0`` suffix that spreadsheets and pandas append. Values with line breaks require
    ``multiline``, which makes files non-splittable. If neither the argument nor ``spark.patronlens.csv.multiline``
    is set, the mode is detected by scanning the raw text. For files that may contain malformed records, use
    :mod:`patronlens.sources.csv_records`.
    """
    # Spark always parses "NaN", but Python writes "nan".
    options = {**CSV_DIALECT, "header": "true", "mode": "FAILFAST", "nanValue": "nan"}
    options |= _resolve_multiline_options(spark, path, multiline)
    header_schema = dict(spark.read.options(**options).csv(path).dtypes)
    source_names = _resolve_column_names(header_schema, schema, path, typed=False)
    type_overrides = {
        name: dtype
        for name, dtype in zip(source_names, schema.values())
        if dtype != "bigint"
    }
    df = _rename_to_schema(
        spark.read.options(**options)
        .schema(to_ddl(header_schema | type_overrides))
        .csv(path),
        source_names,
        schema,
    )
    return df.withColumns(
        {
            name: _parse_id_or_fail(name)
            for name, dtype in schema.items()
            if dtype == "bigint"
        }
    )


def _resolve_multiline_options(
    spark: SparkSession, path: str, multiline: bool | None
) -> dict[str, str]:
    """Return the multiline reader options. Auto-detection looks for a line with an odd number of quotes."""
    if multiline is None and (setting := spark.conf.get(MULTILINE_SETTING, None)):
        multiline = setting.lower() == "true"
    if multiline is None:
        quote_count = F.octet_length("value") - F.octet_length(
            F.replace("value", F.lit('"'))
        )
        multiline = not spark.read.text(path).where(quote_count % 2 == 1).isEmpty()
    if not multiline:
        return {}
    # When it auto-detects the line separator, the parser also rewrites carriage returns inside values.
    first_line = spark.read.text(path, lineSep="\n").first()
    return {"multiLine": "true"} | (
        {} if first_line and "\r" in first_line.value else {"lineSep": "\n"}
    )


def _parse_id_or_fail(name: str) -> Column:
    raw_value = F.col(quoted(name))
    parse_error = F.raise_error(
        F.concat(
            F.lit(f"Column {name} holds text that is not a whole number: "), raw_value
        )
    )
    return F.when(raw_value.isNotNull(), F.coalesce(strict_id(name), parse_error))


def _rename_to_schema(
    df: DataFrame, source_names: list[str], schema: Schema
) -> DataFrame:
    return df if df.columns == list(schema) else df.select(*source_names).toDF(*schema)


_READERS = {"parquet": read_parquet, "csv": read_csv}


def locate_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of ``<name>.parquet`` in ``data_dir``, or else ``<name>.csv``. Either may be a directory."""
    files = Files(spark)
    for file_format in _READERS:
        path = f"{data_dir}/{name}.{file_format}"
        if files.exists(path):
            return path
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv.")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known input tables from a data directory."""
    path = locate_table(spark, data_dir, name)
    return _READERS[path.rpartition(".")[2]](spark, path, TABLES[name])


def filter_by_period(
    lines_df: DataFrame,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Filter to invoice lines dated in ``[start, end)``. The predicates are pushed down to the scan."""
    if start is not None:
        lines_df = lines_df.where(F.col("invoice_date") >= timestamp_literal(start))
    if end is not None:
        lines_df = lines_df.where(F.col("invoice_date") < timestamp_literal(end))
    return lines_df


def load_transactions(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Load invoice lines from Parquet or CSV, optionally filtered to ``[start, end)``."""
    return filter_by_period(
        _READERS[file_format](spark, path, INVOICE_LINES), start, end
    )


def read_lines(
    spark: SparkSession,
    data_dir: str,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
) -> DataFrame:
    """Read invoice lines from a data directory, optionally filtered to ``[start, end)``."""
    path = locate_table(spark, data_dir, "invoice_lines")
    return load_transactions(spark, path, path.rpartition(".")[2], start, end)


def load_snapshot(
    spark: SparkSession, path: str, file_format: str = "csv"
) -> DataFrame:
    """Load a customer snapshot from CSV or Parquet. Date columns are left as strings."""
    return _READERS[file_format](spark, path, CUSTOMER_SNAPSHOT)
