"""Cluster-wide request rate limiting without a coordinator."""

import threading
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import TaskContext
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class RateLimiter:
    """Limit requests to ``per_second`` across all executors, including retries.

    Each second is divided into that many time slots, assigned round-robin to ``n_tasks`` tasks. A
    task sends only in its own slots, so extra executors, extra connections and task retries cannot
    raise the rate. The limit applies per job; speculative execution would exceed it.
    """

    per_second: float
    n_tasks: int = 8

    def __post_init__(self) -> None:
        if not self.per_second > 0 or self.n_tasks < 1:
            raise ValueError("a budget needs a positive rate and at least one task")

    def narrow(self, df: DataFrame) -> DataFrame:
        """Coalesce to at most ``n_tasks`` partitions. Existing partitions are never split."""
        return df.coalesce(self.n_tasks)

    def pacer(self) -> Callable[[], None]:
        """Return a thread-safe function that blocks until the current task's next time slot."""
        period = self.n_tasks / self.per_second
        offset = TaskContext.get().partitionId() % self.n_tasks / self.per_second
        lock, last_slot = threading.Lock(), 0

        def wait_for_slot() -> None:
            nonlocal last_slot
            with lock:
                slot = last_slot = max(last_slot, (time.time() - offset) // period) + 1
            time.sleep(max(slot * period + offset - time.time(), 0))

        return wait_for_slot
