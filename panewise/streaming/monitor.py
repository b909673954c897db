"""Progress monitoring for streaming queries."""

import logging
import time

from pyspark.sql.streaming import StreamingQuery

logger = logging.getLogger(__name__)

_LOG_INTERVAL_SECONDS = 10


class QueryMonitor:
    """Logs each non-empty batch of a streaming query once."""

    def __init__(self, name: str, query: StreamingQuery):
        self.query = query
        self._name = name
        self._logged_batch_id = -1
        self._logged_at = time.monotonic()
        self._seen_reports: set[str | None] = set()

    def has_ended_batch(self) -> bool:
        """Return whether the batch in progress at the first call to this method has finished."""
        progress = self.query.lastProgress
        self._seen_reports.add(progress and progress.timestamp)
        return len(self._seen_reports) > 1 or not self.query.status["isTriggerActive"]

    def log_if_due(self) -> None:
        if time.monotonic() >= self._logged_at + _LOG_INTERVAL_SECONDS:
            self._log()

    def stop(self) -> None:
        self.query.stop()
        self._log()

    def _log(self) -> None:
        self._logged_at = time.monotonic()
        for progress in self.query.recentProgress:
            if progress.batchId <= self._logged_batch_id or not progress.numInputRows:
                continue
            self._logged_batch_id = progress.batchId
            logger.info(
                "%s batch %d took %d ms",
                self._name,
                progress.batchId,
                progress.batchDuration,
            )
