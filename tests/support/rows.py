"""Helpers for creating small test DataFrames and comparing results."""

import os
import re
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from capturelake import schemas


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _to_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schemas.TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def create_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or a table name; omitted columns are null."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def write_parquet(path: Path, rows: Iterable[dict | tuple], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as hashable tuples, with timestamps normalized to UTC."""

    def normalize(value):
        if isinstance(value, datetime):
            return value.astimezone(UTC)
        if isinstance(value, dict):
            return tuple(map(normalize, value.values()))
        return tuple(map(normalize, value)) if isinstance(value, list) else value

    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(map(normalize, column.to_pylist()) for column in table.columns)))


def values(df: DataFrame) -> list:
    """Collect the values of a single-column DataFrame."""
    return [value for (value,) in collect_tuples(df)]


def run_sql(statement: str, data_dir: str) -> list[tuple]:
    """Run a SQL statement in DuckDB against the tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return collect_tuples(connection.sql(statement).to_arrow_table())


def assert_same_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicates and ignoring order."""
    actual_counts = Counter(collect_tuples(actual))
    expected_counts = Counter(expected)
    unexpected = list((actual_counts - expected_counts).items())
    missing = list((expected_counts - actual_counts).items())
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. This is the final plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_binary_columns(df: DataFrame) -> list[str]:
    """Return the names of columns holding binary data in each shuffle of the plan, excluding aggregation buffers."""
    names, nodes = [], [df._jdf.queryExecution().executedPlan().initialPlan()]
    while nodes:
        node = nodes.pop()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            names += re.findall(
                r"(\w+):(?:map<bigint,)?binary", node.schema().catalogString()
            )
    return sorted(name for name in names if name != "buf")


def corrupt_files(files: Iterable[Path]) -> None:
    """Overwrite files with zeros, preserving size and timestamps, so a test fails only if it reads one of them."""
    for file in files:
        file_stat = file.stat()
        file.write_bytes(bytes(file_stat.st_size))
        os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))
