"""Helpers for writing and reading directories of input tables without Spark."""

from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfline.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<struct<key:string,value:string>>": pa.list_(
        pa.struct({"key": pa.string(), "value": pa.string()})
    ),
}


class InputTables:
    """A directory of input tables. Index by table name to get that table's rows as dicts."""

    def __init__(self, input_dir: Path):
        self.dir = str(input_dir)

    def __getitem__(self, name: str) -> list[dict]:
        return _read_parquet(f"{self.dir}/{name}.parquet")

    def sql(self, query: str) -> pa.Table:
        """Run a DuckDB query over the tables and return the result."""
        with duckdb.connect() as connection:
            for path in Path(self.dir).glob("*.parquet"):
                connection.read_parquet(str(path)).create_view(path.stem)
            return pa.table(connection.sql(query))


def write_file(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to one Parquet file using the table's schema. Missing fields are null."""
    columns = (column.split(" ") for column in TABLE_SCHEMAS[table_name].split(", "))
    schema = pa.schema({name: _ARROW_TYPES[data_type] for name, data_type in columns})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(input_dir: Path, **rows: list[dict]) -> InputTables:
    """Write every input table, empty unless rows are given for it."""
    for table_name in TABLE_SCHEMAS:
        write_file(
            input_dir / f"{table_name}.parquet", table_name, rows.get(table_name, [])
        )
    return InputTables(input_dir)


@cache
def _read_parquet(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()
