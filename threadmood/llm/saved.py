"""Persistence for fitted models and indexes."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from threadmood.sources import storage


@dataclass(frozen=True)
class ModelStore:
    """Parquet tables plus a JSON summary, which is written last so partial models never load."""

    spark: SparkSession
    path: str

    def write(self, summary: Mapping[str, object], **tables: DataFrame) -> None:
        """Write each table under its name, then the summary. Existing data is never overwritten."""
        for name, table in tables.items():
            table.write.parquet(f"{self.path}/{name}", compression="zstd")
        storage.write_text(self.spark, f"{self.path}/model.json", json.dumps(summary))

    def summary(self) -> dict:
        if not storage.exists(self.spark, f"{self.path}/model.json"):
            raise FileNotFoundError(f"no complete model under {self.path}")
        return json.loads(storage.read_text(self.spark, f"{self.path}/model.json"))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")
