"""Poll the batch progress of a running streaming query."""

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress


class BatchProgressReader:
    """Reads a query's progress updates, returning each completed batch only once."""

    def __init__(self, query: StreamingQuery):
        self._query = query
        self._seen_through = ""

    def new(self) -> list[StreamingQueryProgress]:
        latest = self._query.lastProgress
        if latest is None or latest.timestamp == self._seen_through:
            return []
        # Timestamps are ISO-8601 strings in UTC, so they sort chronologically.
        updates = [
            progress
            for progress in self._query.recentProgress
            if progress.timestamp > self._seen_through
        ]
        self._seen_through = max(
            (progress.timestamp for progress in updates), default=latest.timestamp
        )
        # Skip the periodic updates that an idle query emits without running a batch.
        return [progress for progress in updates if "addBatch" in progress.durationMs]
