"""Audit columns recording which pipeline run wrote a row, and when."""

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

AUDIT_COLUMNS = ("pipeline_run_id", "ingestion_timestamp")
AUDIT_SCHEMA = "pipeline_run_id string, ingestion_timestamp timestamp"


@dataclass(frozen=True)
class Run:
    """A single job execution. All tables it writes share the same run id and ingestion timestamp."""

    id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            dict(zip(AUDIT_COLUMNS, (lit(self.id), lit(self.started))))
        )
