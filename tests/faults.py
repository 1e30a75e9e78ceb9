"""Fault injection helpers that simulate failures at a given step of a job."""

from contextlib import AbstractContextManager
from unittest.mock import patch

from pyspark.sql import SparkSession


class Stopped(Exception):
    """Raised to simulate the job being killed."""


def crash_before(target: object, attribute: str) -> AbstractContextManager:
    """Patch `target.attribute` to raise `Stopped` instead of running."""
    return patch.object(target, attribute, side_effect=Stopped)


def crash_after(target: object, attribute: str) -> AbstractContextManager:
    """Patch `target.attribute` to run normally and then raise `Stopped`."""
    original = getattr(target, attribute)

    def run_then_crash(*args):
        original(*args)
        raise Stopped

    return patch.object(target, attribute, run_then_crash)


def evict_cache_before(
    spark: SparkSession, target: object, attribute: str
) -> AbstractContextManager:
    """Patch `target.attribute` to evict all cached partitions before running, simulating executor loss."""
    original = getattr(target, attribute)

    def evict_then_run(*args):
        block_manager_master = spark._jsc.sc().env().blockManager().master()
        for rdd_id in spark._jsc.getPersistentRDDs():
            block_manager_master.removeRdd(rdd_id, True)
        return original(*args)

    return patch.object(target, attribute, evict_then_run)
