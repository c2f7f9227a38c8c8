"""A file-based lock on shared storage that prevents concurrent runs of a job."""

import random
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from candlemill.sources.filesystem import Folder

LOCK_LIFETIME_SECONDS = 3600

_CLAIM_NAME = "claim"


@contextmanager
def run_lock(
    spark: SparkSession, folder: str, lifetime_seconds: float = LOCK_LIFETIME_SECONDS
) -> Iterator[bool]:
    """Try to acquire the lock without waiting for its release, and yield whether it was acquired.

    A process writes a claim file and acquires the lock if no other claim is active. On conflict,
    it deletes its claim and retries after a random backoff. The claim is deleted on exit, even
    after an error. A claim left by a killed process expires after ``lifetime_seconds``.
    """
    lock_folder = Folder(spark, folder)

    def list_active_claims() -> set[str]:
        return set(
            lock_folder.names(_CLAIM_NAME, changed_after=time.time() - lifetime_seconds)
        )

    while not list_active_claims():
        with lock_folder.temporary_entry(_CLAIM_NAME) as own_claim:
            lock_folder.write_text(own_claim, spark.sparkContext.applicationId)
            if list_active_claims() <= {own_claim}:
                yield True
                return
        time.sleep(random.random())
    yield False
