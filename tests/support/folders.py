"""Helpers for reading and writing test data folders without Spark."""

import os
import time
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.brute_force import normalize_or_none
from topictide.sources.tables import DIMENSION, SCHEMAS


def get_test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(f"set TEST_DATA_DIR to the folder that holds {name}")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


class DataFolder:
    def __init__(self, path):
        self.path = str(path)

    def rows(self, table_name):
        return pq.read_table(f"{self.path}/{table_name}.parquet").to_pylist(
            maps_as_pydicts="strict"
        )

    def arrivals(self):
        """Return rows with valid embeddings in `seq` order, adding a normalized `vector`."""
        rows = sorted(self.rows("embedded_docs"), key=lambda row: row["seq"])
        normalized = [
            {**row, "vector": normalize_or_none(row["embedding"], DIMENSION)}
            for row in rows
        ]
        return [row for row in normalized if row["vector"] is not None]

    def decoded(self):
        """Return valid messages in `seq` order, adding `uuid` and `text` (newlines become spaces)."""
        return [
            {**row, "uuid": uuid, "text": text.replace("\n", " ")}
            for row in sorted(self.rows("messages"), key=lambda row: row["seq"])
            if (uuid := (row["attributes"] or {}).get("uuid")) is not None
            and (text := row["attributes"].get("text")) is not None
        ]

    def sql(self, query):
        with duckdb.connect() as connection:
            for table_name in SCHEMAS:
                connection.read_parquet(
                    f"{self.path}/{table_name}.parquet"
                ).create_view(table_name)
            return pa.table(connection.sql(query)).to_pylist()


def write_rows(path, table_name, rows):
    """Write dicts as one Parquet file with the schema of the named table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def append_stream_file(folder, table_name, rows):
    """Add a file to a streaming source folder, with a later mtime than the existing files."""
    file_index = len(list(Path(folder).glob("*.parquet")))
    path = Path(folder) / f"{file_index:04}.parquet"
    write_rows(path, table_name, rows)
    os.utime(path, (time.time(), time.time() - 1000 + file_index))


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a failure just before a batch commits."""
    commits_dir = Path(checkpoint_dir) / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
