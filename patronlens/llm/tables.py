"""Schemas and readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from patronlens.sources.tables import read_parquet

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The named columns of ``documents.parquet``, by default all five. The file needs no others."""
    return read_parquet(
        spark,
        f"{data_dir}/documents.parquet",
        {name: DOCUMENTS_SCHEMA[name] for name in columns or DOCUMENTS_SCHEMA},
    )


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw web pages in ``pages.parquet``."""
    return read_parquet(spark, f"{data_dir}/pages.parquet", PAGES_SCHEMA)
