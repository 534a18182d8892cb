"""Scans of the service's tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carecadence.sources import schemas


class Tables:
    """Reads the tables under one folder, each with its declared schema.

    ``root`` holds ``<table>.parquet`` files or folders. Reads are lazy, so
    Catalyst prunes columns and pushes filters into each scan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.BY_NAME[name]).parquet(self.path(name))

    def observations(self) -> DataFrame:
        return self.read("observations")

    def conditions(self) -> DataFrame:
        return self.read("conditions")

    def ledger(self) -> DataFrame:
        """The send ledger as exported (``sent_status``)."""
        return self.read("sent_status")

    def gateway_log(self) -> DataFrame:
        return self.read("gateway_log")

    def attempts(self) -> DataFrame:
        return self.read("send_attempts")

    def report(self) -> DataFrame:
        return self.read("outreach_report")

    def templates(self) -> DataFrame:
        return self.read("message_templates")
