"""Helpers for reading and writing input tables without Spark."""

from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.sources.tables import SCHEMAS


class Tables:
    """A directory of input tables stored as Parquet files."""

    def __init__(self, folder: Path | str):
        self.folder = Path(folder)
        self.path = str(folder)
        self.rows = cache(
            lambda name: pq.read_table(self.folder / f"{name}.parquet").to_pylist()
        )

    def write(self, name: str, rows: list[dict], schema: str | None = None) -> "Tables":
        """Write a table to Parquet, filling missing columns with null."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema or SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, arrow_schema), self.folder / f"{name}.parquet"
        )
        self.rows.cache_clear()
        return self

    def write_files(self, files: dict[str, bytes | str | None]) -> "Tables":
        """Write the ``raw_files`` landing table from a path-to-content mapping, with file IDs starting at 1."""
        rows = [
            {
                "file_id": file_id,
                "folder": path.split("/")[0],
                "file_path": path,
                "file_name": path.split("/")[-1],
                "file_bytes": content.encode() if isinstance(content, str) else content,
            }
            for file_id, (path, content) in enumerate(files.items(), 1)
        ]
        return self.write("raw_files", rows)

    def files(self, folder: str) -> list[dict]:
        """Return the landing table rows for ``folder`` that have non-null content."""
        return [
            file
            for file in self.rows("raw_files")
            if file["folder"] == folder and file["file_bytes"] is not None
        ]

    def query(self, sql: str) -> pa.Table:
        """Run a DuckDB query, registering each referenced table as a view."""
        with duckdb.connect() as connection:
            for path in self.folder.glob("*.parquet"):
                if path.stem in sql:
                    connection.execute(
                        f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
                    )
            return connection.sql(sql).to_arrow_table()
