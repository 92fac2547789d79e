"""Backfill historical changes into the lake."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from tillhouse.ingest.lake import merge_newest
from tillhouse.session import run_concurrently
from tillhouse.sources.entities import INCREMENTAL
from tillhouse.sources.feeds import Feeds, changed_between
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.warehouse import Warehouse

DAYS_PER_STEP = 92


def read_changes_between(
    feeds: Feeds, entity: str, first_day: date, last_day: date
) -> DataFrame:
    """Read an entity's records that changed in the inclusive UTC date range, regardless of which run delivered them."""
    start_time = datetime.combine(first_day, time.min)
    end_time = datetime.combine(last_day, time.max)
    return changed_between(feeds.records(entity), start_time, end_time)


def backfill(
    feeds: Feeds,
    warehouse: Warehouse,
    first_day: date,
    last_day: date,
    days_per_step: int = DAYS_PER_STEP,
    redo: bool = False,
) -> dict[str, int]:
    """Backfill the incremental lake tables for an inclusive date range and return the days loaded per entity.

    Only newer records overwrite existing ones, so ranges can be split, rerun or loaded in any order. This also lets one
    feed scan cover ``days_per_step`` days. Completed steps are checkpointed and skipped unless ``redo`` is set.
    """
    if last_day < first_day or days_per_step < 1:
        raise ValueError(
            f"cannot backfill from {first_day} to {last_day} in steps of {days_per_step} days"
        )
    days = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]

    def backfill_entity(entity: str) -> int:
        progress = warehouse.table(f"backfill/{entity}", key=["day"])
        completed_days = (
            {row.day for row in progress.read().collect()}
            if progress.exists() and not redo
            else set()
        )
        pending_days = [day for day in days if day not in completed_days]
        for start in range(0, len(pending_days), days_per_step):
            step_days = pending_days[start : start + days_per_step]
            merge_newest(
                warehouse,
                entity,
                read_changes_between(feeds, entity, step_days[0], step_days[-1]),
            )
            progress.upsert(
                create_literal_df(
                    feeds.spark, ({"day": day} for day in step_days), "day DATE"
                )
            )
        return len(pending_days)

    return run_concurrently(feeds.spark, backfill_entity, INCREMENTAL)
