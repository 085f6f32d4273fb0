"""Helpers for writing small Parquet source tables from Python rows."""

import re
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyboard.schema import INPUT_TABLES, Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TEXT_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def write_source(source_dir: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write every input table, leaving unspecified tables empty."""
    unknown_tables = set(rows_by_table) - {table.name for table in INPUT_TABLES}
    assert not unknown_tables, unknown_tables
    for table in INPUT_TABLES:
        deliver(source_dir, table, rows_by_table.get(table.name, []))
    return str(source_dir)


def deliver(source_dir: Path | str, table: Table, rows: Sequence[tuple]) -> None:
    """Append one Parquet file to a table. Dates, timestamps and decimals may be strings."""
    columns = {
        name: _to_arrow_array([row[index] for row in rows], data_type)
        for index, (name, data_type) in enumerate(table.columns.items())
    }
    table_dir = Path(source_dir, f"{table.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns),
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet",
    )


def _to_arrow_array(values: list, data_type: str) -> pa.Array:
    if data_type.startswith("decimal"):
        decimals = [None if value is None else Decimal(str(value)) for value in values]
        return pa.array(
            decimals, pa.decimal128(*map(int, re.findall(r"\d+", data_type)))
        )
    parse = _TEXT_PARSERS.get(data_type, str)
    parsed_values = [
        parse(value) if isinstance(value, str) else value for value in values
    ]
    return pa.array(parsed_values, _ARROW_TYPES[data_type])
