"""Running streams to completion and locating their folders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickloom.session import run_folder


@dataclass(frozen=True)
class StreamFolders:
    """Sink and checkpoint folders of one streaming job, under the shared checkpoint root."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> StreamFolders:
        return cls(run_folder(spark, job))

    def sink(self, name: str = "sink") -> str:
        return f"{self.root}/{name}"

    def checkpoint(self, name: str = "sink") -> str:
        return f"{self.root}/_checkpoints/{name}"


def await_all(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish and surface their failures."""
    for q in queries:
        q.awaitTermination()
        err = q.exception()
        if err is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}")
