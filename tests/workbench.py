"""Test harness for running repeated loads against a persistent warehouse."""

from pathlib import Path

from debitwatch.sources.deliveries import read_deliveries
from debitwatch.warehouse.loader import INSERT_ONLY, Loader
from debitwatch.warehouse.store import Warehouse
from tests.tables import deliver


class WarehouseHarness:
    """Manage an input data directory and a warehouse that is reopened on every access."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.data_dir = deliver(base_dir / "data")
        self.warehouse_dir = str(base_dir / "warehouse")

    @property
    def warehouse(self):
        return Warehouse(self.spark, self.warehouse_dir)

    def deliver(self, **rows):
        return read_deliveries(self.spark, deliver(self.data_dir, **rows))

    def load(self, feeds, mode=INSERT_ONLY, **rows):
        Loader(self.warehouse, feeds, mode).catch_up(self.deliver(**rows))

    def files(self, pattern="**/*.parquet"):
        return {
            path for path in Path(self.warehouse_dir).glob(pattern) if path.is_file()
        }

    def run(self, job):
        return job(self.spark, self.data_dir, self.warehouse_dir)

    def spoil(self, pattern):
        """Corrupt the matching warehouse files so a test can verify they are never read."""
        assert self.files(pattern)
        for file in self.files(pattern):
            file.write_text("spoilt for the test, so that reading it would fail")
