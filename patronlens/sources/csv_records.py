"""Parse potentially malformed CSV text into typed records, with a reason for every rejected line.

The input is a table of text lines: ``file_name``, ``line_no`` (1 is the header) and ``raw_line``.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronlens.execution import materialize
from patronlens.functions.dates import strict_date, strict_timestamp
from patronlens.functions.numbers import strict_id, strict_integer, strict_number
from patronlens.operators.joins import lookup_join
from patronlens.sources.files import Files
from patronlens.sources.schemas import CUSTOMER_SNAPSHOT, INVOICE_LINES, TEXT_LINES
from patronlens.sources.tables import CSV_DIALECT, read_table

# A field is either fully quoted, with inner quotes doubled, or does not start with a quote.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Spark's CSV parser drops NUL and ends a record at U+FFFF, so these are percent-encoded before parsing.
_PERCENT_ENCODINGS = {"%": "%25", "+": "%2B", "\0": "%00", "\uffff": "%EF%BF%BF"}


@dataclass(frozen=True)
class RecordFormat:
    """A record's ordered field names, parsers and required fields. Parsers return null for invalid input."""

    fields: Sequence[str]
    parsers: Mapping[str, Callable[[str], Column]]
    required: Sequence[str] = ()


INVOICE_RECORD = RecordFormat(
    fields=tuple(INVOICE_LINES),
    parsers={
        "quantity": strict_integer,
        "invoice_date": strict_timestamp,
        "price": strict_number,
        "customer_id": strict_id,
    },
)

CUSTOMER_RECORD = RecordFormat(
    fields=tuple(CUSTOMER_SNAPSHOT),
    parsers={
        **{name: strict_date for name in CUSTOMER_SNAPSHOT if "date" in name},
        **{name: strict_number for name in CUSTOMER_SNAPSHOT if "total_ever" in name},
    },
    required=("master_id",),
)


def read_text_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read all files in a directory as numbered lines. Large files are still split across tasks.

    Each split's line number offset is derived from the cumulative line counts of the file's splits. The lines are
    materialized first because a second read may produce different split boundaries.
    """
    split_keys = ["file_name", "split_start"]
    text_df = spark.read.text(directory).selectExpr(
        "_metadata.file_name AS file_name",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS row",
        "value AS raw_line",
    )
    lines_df = materialize(text_df)
    split_stats_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("row").alias("last_row")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets_df = split_stats_df.select(
        *split_keys, (last_line_no - F.col("last_row")).alias("shift")
    )
    return lookup_join(lines_df, offsets_df, split_keys).selectExpr(
        "file_name", "row + shift AS line_no", "raw_line"
    )


def read_export_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an export's text lines from the CSV files in directory ``name``, falling back to the table of that name."""
    export_dir = f"{data_dir}/{name}"
    return (
        read_text_lines(spark, export_dir)
        if Files(spark).exists(export_dir)
        else read_table(spark, data_dir, name)
    )


def _split_fields(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add the fields as strings, plus the corrupt record column ``_misshapen``, set when the field count is wrong."""
    encoded_line = F.col("raw_line")
    for char, escape_sequence in _PERCENT_ENCODINGS.items():
        encoded_line = F.replace(encoded_line, F.lit(char), F.lit(escape_sequence))
    schema = ", ".join(f"{name} string" for name in [*fields, "_misshapen"])
    record = F.from_csv(
        encoded_line, schema, {**CSV_DIALECT, "columnNameOfCorruptRecord": "_misshapen"}
    )
    decoded_cols = {
        name: F.expr(f"IF(contains({name}, '%'), url_decode({name}), {name})")
        for name in fields
    }
    # The inline generator ensures each line is parsed once, however many downstream filters reference its fields.
    return lines_df.select(*TEXT_LINES, F.inline(F.array(record))).withColumns(
        decoded_cols
    )


def parse_records(lines_df: DataFrame, record_format: RecordFormat) -> DataFrame:
    """Add the typed fields, a ``status`` and a ``reason`` to every text line.

    Headers and empty lines are ``skipped``. Other lines are ``rejected`` with the first validation error as the
    reason, or ``accepted`` if valid. Empty fields are null, and strings are never trimmed. Only rejected lines keep
    their ``raw_line``.
    """
    fields_df = _split_fields(lines_df, record_format.fields)
    parsed_df = fields_df.withColumns(
        {f"_typed_{name}": parse(name) for name, parse in record_format.parsers.items()}
    )

    raw_line = F.col("raw_line")
    reject_reason = F.when(
        raw_line.contains('"') & ~raw_line.rlike(_VALID_QUOTING_PATTERN), "bad_quoting"
    )
    reject_reason = reject_reason.when(
        F.expr("_misshapen IS NOT NULL"), "wrong_field_count"
    )
    # The parser returns no record for a whitespace-only line and does not flag it as corrupt.
    reject_reason = reject_reason.when(
        F.expr("NOT contains(raw_line, ',')"), "wrong_field_count"
    )
    for name in record_format.required:
        reject_reason = reject_reason.when(F.isnull(name), f"missing_{name}")
    for name in record_format.parsers:
        reject_reason = reject_reason.when(
            F.expr(f"{name} IS NOT NULL AND _typed_{name} IS NULL"), f"invalid_{name}"
        )

    skip_condition = "line_no = 1 OR raw_line = ''"
    return parsed_df.withColumn(
        "reason", F.when(~F.expr(skip_condition), reject_reason)
    ).selectExpr(
        "file_name",
        "line_no",
        "IF(reason IS NULL, NULL, raw_line) AS raw_line",
        *[
            f"_typed_{name} AS {name}" if name in record_format.parsers else name
            for name in record_format.fields
        ],
        f"CASE WHEN {skip_condition} THEN 'skipped' WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status",
        "reason",
    )


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their file name, line number, raw text and rejection reason."""
    return parsed_df.filter("status = 'rejected'").select(*TEXT_LINES, "reason")


def count_lines_by_file(parsed_df: DataFrame) -> DataFrame:
    """Count accepted, rejected and skipped lines per file. The counts sum to the file's total line count."""
    statuses = ("accepted", "rejected", "skipped")
    return parsed_df.groupBy("file_name").agg(
        *[F.expr(f"count_if(status = '{s}') AS {s}") for s in statuses]
    )
