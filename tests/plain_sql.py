"""Helpers for running the reference SQL statements in DuckDB and comparing tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollgap.plans import sql


class ReferenceSql:
    """Run the reference statements over a directory of input tables, materializing each result once."""

    def __init__(self, data_dir: str, statements: dict[str, str] | None = None):
        self.data_dir = data_dir
        self.texts = statements or sql.load_statements()
        self._connection = duckdb.connect()
        self._connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            self._connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
            )

    def table(self, name: str) -> pa.Table:
        for table_name, statement in sql.resolve_dependencies(name, self.texts).items():
            self._connection.execute(
                f"CREATE TABLE IF NOT EXISTS {table_name} AS {statement}"
            )
        return self.query(f"SELECT * FROM {name}")

    def query(self, statement: str) -> pa.Table:
        return pa.table(self._connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use rtol=1e-9, plus atol=1e-6 for metres."""
    assert actual.column_names == expected.column_names
    for actual_col, expected_col in zip(actual.schema, expected.schema):
        assert actual_col.type.id == expected_col.type.id, actual_col.name
    assert actual.num_rows == expected.num_rows
    expected = expected.cast(
        pa.schema([(field.name, field.type) for field in actual.schema])
    )
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    actual, expected = (
        table.sort_by([(field.name, "ascending") for field in fields])
        for table in (actual, expected)
    )
    for field in fields:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert pc.is_null(actual_col).equals(pc.is_null(expected_col)), field.name
            atol = 1e-6 if field.name.endswith("_m") else 1e-13
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=atol,
                err_msg=field.name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{field.name}: {len(mismatches)} differ, such as {mismatches[0]}"
