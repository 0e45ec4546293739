"""Tests that streaming jobs match batch results regardless of micro-batching, restarts and replays."""

import datetime
import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tablewright.sources.catalog import CUSTOMERS, PROPERTIES, SALES, table_path
from tablewright.streaming import customers, customers_sql, sales, sales_sql
from tests.helpers import assert_matches_sql, read_pandas, rows

STREAM_CASES = [
    (sales.stream_acquire_properties, SALES, sales_sql.SOLD_PARCELS),
    (sales.stream_monthly_error, SALES, sales_sql.MONTHLY_ERROR),
    (sales.stream_welch_ttest, SALES, sales_sql.MEAN_COMPARISONS),
    (sales.stream_outlier_flags, SALES, sales_sql.FLAGGED_SALES),
    (customers.stream_assign_segments, CUSTOMERS, customers_sql.LABELLED_CUSTOMERS),
]


class StreamSourceFolder:
    """A copy of a data folder in which one table starts empty and receives files incrementally."""

    def __init__(self, source: str, folder: Path, name: str) -> None:
        shutil.copytree(
            source, folder, ignore=shutil.ignore_patterns(f"{name}.parquet")
        )
        self.data_dir = str(folder)
        self.all_rows = pq.read_table(table_path(source, name))
        self._table = Path(table_path(self.data_dir, name))
        self._table.mkdir()

    def receive(self, batch: pa.Table) -> None:
        """Atomically add a file with an mtime a month before the previous file's, to simulate a late arrival."""
        file_index = len(list(self._table.iterdir()))
        temp_path = self._table / "_draft"
        pq.write_table(batch, temp_path)
        mtime = time.time() - file_index * 30 * 24 * 3600
        os.utime(temp_path, (mtime, mtime))
        temp_path.rename(self._table / f"{file_index}.parquet")


def delete_last_commit(output_folder: str) -> None:
    """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
    (commits_dir,) = Path(output_folder).glob("*_progress/commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job, name, sql", STREAM_CASES, ids=[job.__name__ for job, _, _ in STREAM_CASES]
)
def test_restarts_and_replays_do_not_lose_or_duplicate_rows(
    spark, awkward_data, tmp_path, outputs, job, name, sql
):
    source = StreamSourceFolder(awkward_data, tmp_path / "data", name)
    pending = source.all_rows
    if job is sales.stream_outlier_flags:
        # The sales used to fit the outlier bounds must be present before the stream first starts.
        is_historical = pc.less(pc.year(pending["transactiondate"]), 2017).fill_null(
            False
        )
        source.receive(pending.filter(is_historical))
        pending = pending.filter(pc.invert(is_historical))
    batch_size = len(pending) // 3 + 1
    for start in range(0, len(pending), batch_size):
        source.receive(pending.slice(start, batch_size))
        job(spark, source.data_dir, outputs.folder)
        delete_last_commit(outputs.folder)
    assert_matches_sql(job(spark, source.data_dir, outputs.folder), sql, awkward_data)


@pytest.mark.parametrize(
    "job, name, sql", STREAM_CASES, ids=[job.__name__ for job, _, _ in STREAM_CASES]
)
def test_stream_without_input_files_is_empty(
    spark, awkward_data, empty_data, tmp_path, job, name, sql
):
    assert_matches_sql(
        job(spark, StreamSourceFolder(awkward_data, tmp_path / "data", name).data_dir),
        sql,
        empty_data,
    )


def test_sale_in_later_year_permanently_removes_parcel(
    spark, awkward_data, tmp_path, outputs
):
    source = StreamSourceFolder(awkward_data, tmp_path / "data", SALES)
    parcel_id = int(
        read_pandas(awkward_data, PROPERTIES)
        .dropna(subset=["latitude", "longitude"])
        .parcelid.iloc[0]
    )

    def ingest_sale(logerror: float, year: int, month: int) -> list[tuple]:
        sale = {
            "parcelid": parcel_id,
            "logerror": logerror,
            "transactiondate": datetime.date(year, month, 1),
        }
        source.receive(pa.Table.from_pylist([sale], source.all_rows.schema))
        return rows(
            sales.stream_acquire_properties(
                spark, source.data_dir, outputs.folder
            ).select("logerror")
        )

    assert ingest_sale(0.5, 2017, 3) == [(0.5,)]
    assert ingest_sale(0.1, 2017, 6) == [(0.1,)]
    assert ingest_sale(0.2, 2018, 1) == []
    assert ingest_sale(0.3, 2017, 9) == []


def test_stream_with_trigger_interval_keeps_ingesting_files(
    spark, awkward_data, tmp_path, outputs
):
    source = StreamSourceFolder(awkward_data, tmp_path / "data", SALES)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            sales.stream_monthly_error,
            spark,
            source.data_dir,
            outputs.folder,
            "100 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            for batch in (source.all_rows[:500], source.all_rows[500:]):
                source.receive(batch)
                query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), sales_sql.MONTHLY_ERROR, awkward_data)


def test_parcel_state_uses_rocksdb_regardless_of_session_config(
    spark, small_data, outputs
):
    sales.stream_acquire_properties(spark, small_data, outputs.folder)
    assert (
        "RocksDBStateStoreProvider"
        in Path(outputs.path("sold_parcels_progress/offsets/0")).read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
