"""Test helpers for running jobs, building inputs and comparing rows."""

import inspect
import math
from concurrent.futures import Executor, Future
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from patronlens.sources.exports import JobOutput
from patronlens.sources.schemas import TABLES, to_ddl

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {
                column: _ARROW_TYPES[dtype]
                for column, dtype in TABLES[table_name].items()
            }
        ),
    )


def create_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows using the schema of the named input table."""
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), to_ddl(TABLES[table_name])
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> Path:
    """Write every input table to a directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return data_dir


def query_duckdb(data_dir: Path | str, query: str) -> list[dict]:
    """Run a DuckDB query against the input tables in a data directory and return its rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in TABLES:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(query).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_csv_lines(export_dir: str) -> list[str]:
    """Return the header of a CSV export, followed by the data lines of its part files in order."""
    parts = [
        path.read_text().splitlines()
        for path in sorted(Path(export_dir).glob("part-*"))
    ]
    return parts[0][:1] + [line for lines in parts for line in lines[1:]]


def to_matrix(rows: list[dict], *columns: str) -> np.ndarray:
    """Convert the given numeric columns to a float array of shape (rows, columns)."""
    return np.array(
        [[row[name] for name in columns] for row in rows], dtype=float
    ).reshape(-1, len(columns))


def index_by_key(rows: list[dict], key: str = "customer_id") -> dict:
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def only(rows: list[dict], *columns: str) -> list[dict]:
    return [{name: row[name] for name in columns} for row in rows]


def _sort_key(row: dict, float_columns: set[str]) -> tuple:
    exact_values = [
        repr(value) for name, value in row.items() if name not in float_columns
    ]
    return exact_values, [
        "" if row[name] is None else f"{row[name] + 0.0:.7e}"
        for name in row
        if name in float_columns
    ]


def _same(first, second) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(first) and math.isnan(second)
        )
    return type(first) is type(second) and first == second


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns, types and values match, ignoring row order. Doubles use a tolerance of 1e-9."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    for actual_row, expected_row in zip(
        *(
            sorted(rows, key=lambda row: _sort_key(row, float_columns))
            for rows in (actual, expected)
        )
    ):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        assert all(
            map(_same, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"


class Dataset:
    """A test dataset that runs each job once in the background and caches the result across tests."""

    def __init__(
        self, spark: SparkSession, data_dir: Path, output_root: Path, pool: Executor
    ):
        self.spark = spark
        self.folder = str(data_dir)
        self._outputs = output_root
        self._pool = pool
        self._runs: dict[object, Future] = {}

    def start(self, *jobs) -> None:
        for job in jobs:
            if job not in self._runs:
                self._runs[job] = self._pool.submit(self._run, job)

    def rows(self, job) -> list[dict]:
        self.start(job)
        return self._runs[job].result()[0]

    def plan(self, job) -> str:
        """Return the physical plan that produced the job's rows."""
        self.start(job)
        return self._runs[job].result()[1]

    def output(self, job) -> JobOutput:
        self.rows(job)
        return JobOutput(self.spark, str(self._outputs / job.__name__))

    def sql(self, query: str) -> list[dict]:
        return query_duckdb(self.folder, query)

    def _run(self, job) -> tuple[list[dict], str]:
        writes_output = "output_dir" in inspect.signature(job).parameters
        result_df = job(
            self.spark,
            self.folder,
            *([str(self._outputs / job.__name__)] if writes_output else []),
        )
        return collect_rows(result_df), get_physical_plan(result_df)


def assert_scalable_plan(plan: str) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan, plan


def get_physical_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
