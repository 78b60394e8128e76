"""Jobs over the appended trending history (the dashboard's data)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee import schemas
from marquee.operators import changelog
from marquee.operators import history as ops
from marquee.operators import trending
from marquee.session import work_path
from marquee.sources import versioned
from marquee.sources.tables import read_table


def _history(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "ranking_history")


def hot_movie_ranking(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The dashboard's ranking: every stored row summed per movie, top ``n`` with labels.

    This keeps the original reading of the table, where every snapshot
    re-adds all earlier clicks; see ``latest_snapshot_leaderboard`` for the
    corrected one.  A missing table raises.
    """
    return trending.ranked_leaderboard(trending.click_totals(_history(spark, tables)), n)


def leaderboard_per_batch(spark: SparkSession, tables: str) -> DataFrame:
    """What each stored append alone says is trending."""
    return ops.leaderboard_per_batch(_history(spark, tables), 10)


def latest_snapshot_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Top ten per run from its latest complete snapshot."""
    return ops.latest_snapshot_leaderboard(_history(spark, tables), 10)


def snapshot_write_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Size and write lag of every append."""
    return ops.snapshot_write_lag(_history(spark, tables))


def leaderboard_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Replay of the dashboard's change check over the whole history."""
    return ops.leaderboard_changes(_history(spark, tables), 10)


def history_dedup(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Rewrite the history with one write per run and batch, as a new table version.

    The de-duplicated rows are written partitioned by ``batch_id`` as the next
    version under ``target`` (a fresh folder by default); readers are then
    switched to it and the published version is returned.
    """
    root = target or work_path(spark, "ranking_history")
    versioned.publish(spark, ops.history_dedup(_history(spark, tables)), root, partition_by=["batch_id"])
    published = spark.read.schema(schemas.RANKING_HISTORY).parquet(versioned.current_version(spark, root))
    return published.select(*ops.HISTORY_COLUMNS)


def history_change_log(spark: SparkSession, tables: str, target: str | None = None, snapshot_every: int = 100) -> DataFrame:
    """Store the history as changed counts and occasional full snapshots, and return the changes.

    Every full snapshot is checked against the previous one and the changes
    in between; the job fails if one does not add up. ``changelog.rebuild_snapshot``
    reads any batch back.
    """
    root = target or work_path(spark, "history_change_log")
    changelog.write_change_log(_history(spark, tables), root, snapshot_every)
    broken = changelog.broken_snapshots(spark, root).limit(5).collect()
    if broken:
        raise RuntimeError(f"snapshots that don't follow from the change log: {[tuple(b) for b in broken]}")
    return spark.read.parquet(f"{root}/changes").select(*changelog.CHANGE_COLUMNS)
