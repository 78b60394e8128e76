"""Readings of the appended trending history.

The streaming job appends its whole window state on every micro-batch, so
the history holds one snapshot per append.  An append is one distinct
``(run_id, batch_id, written_at)``: a batch written twice, or first partially
and then in full, shows up as two appends of the same batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.time import seconds_between
from marquee.operators.common import running_extreme, top_k_per_group, with_sequence

APPEND_KEY = ["run_id", "batch_id", "written_at"]
# Appends in the order they were written.
APPEND_ORDER = ["written_at", "run_id", "batch_id"]
# Appends that one task adds up for a movie, which may be in every append.
APPENDS_PER_BLOCK = 1_000
# Appends between the coarser boards that bound the totals of finer ones.
APPENDS_PER_STEP = 128
HISTORY_COLUMNS = ["run_id", "batch_id", "written_at", "window_start", "window_end", "movie_id", "click_count"]


def leaderboard_per_batch(history: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` movies of every append by the sum of its window counts."""
    per_append = (history.groupBy(*APPEND_KEY, "movie_id")
                  .agg(F.sum("click_count").alias("window_total")))
    top = top_k_per_group(per_append, APPEND_KEY, [F.desc("window_total"), F.asc("movie_id")], n)
    return top.select(*APPEND_KEY, F.col("rank").cast("int").alias("rank"), "movie_id", "window_total")


def latest_writes(history: DataFrame, group: list[str]) -> DataFrame:
    """Rows of the latest ``(batch_id, written_at)`` write of each ``group``.

    The latest write per group is found by an aggregation and kept with a
    semi join, so no task ever holds a whole run or batch.
    """
    others = [c for c in group if c not in ("batch_id", "written_at")]
    latest = (history.groupBy(*group)
              .agg(F.max(F.struct("batch_id", "written_at")).alias("latest"))
              .select(*others, F.col("latest.batch_id").alias("batch_id"),
                      F.col("latest.written_at").alias("written_at")))
    return history.join(latest, others + ["batch_id", "written_at"], "left_semi")


def latest_snapshot_leaderboard(history: DataFrame, n: int = 10) -> DataFrame:
    """Per run, the top ``n`` movies of its latest complete snapshot."""
    latest = latest_writes(history, ["run_id"])
    totals = latest.groupBy("run_id", "movie_id").agg(F.sum("click_count").alias("window_total"))
    top = top_k_per_group(totals, ["run_id"], [F.desc("window_total"), F.asc("movie_id")], n)
    return top.select("run_id", F.col("rank").cast("int").alias("rank"), "movie_id", "window_total")


def history_dedup(history: DataFrame) -> DataFrame:
    """Keep, for every ``(run_id, batch_id)``, only the rows of its last write.

    Repeated appends and partial first writes of a batch are dropped; the
    result is a fixed point (running it again changes nothing).
    """
    return latest_writes(history, ["run_id", "batch_id"]).select(*HISTORY_COLUMNS)


def snapshot_write_lag(history: DataFrame) -> DataFrame:
    """Per append: rows, distinct movies, newest window end and write lag in seconds."""
    return (history.groupBy(*APPEND_KEY)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("movie_id").alias("n_movies"),
                 F.max("window_end").alias("newest_window_end"))
            .withColumn("lag_seconds", seconds_between(F.col("written_at"), F.col("newest_window_end"))))


def running_movie_totals(deltas: DataFrame) -> DataFrame:
    """Add each movie's ``total`` up to each append, and ``next_seq``, the append that changes it next.

    ``deltas`` has ``movie_id``, ``seq`` and ``delta``. Totals run within
    blocks of appends; a table with one row per movie and block carries them on.
    """
    blocked = deltas.withColumn("block", F.floor(F.col("seq") / APPENDS_PER_BLOCK))
    by_block = Window.partitionBy("_movie").orderBy("_block")
    carried = (blocked.groupBy(F.col("movie_id").alias("_movie"), F.col("block").alias("_block"))
               .agg(F.sum("delta").alias("sum"), F.min("seq").alias("first"))
               .select("_movie", "_block", F.lead("first").over(by_block).alias("_next"),
                       F.coalesce(F.sum("sum").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before")))
    within = Window.partitionBy("movie_id", "block").orderBy("seq")
    summed = (blocked.withColumn("total", F.sum("delta").over(within.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("next_seq", F.lead("seq").over(within)))
    return (summed.join(carried, F.col("movie_id").eqNullSafe(F.col("_movie")) & (F.col("block") == F.col("_block")))
            .select(*deltas.columns, (F.col("total") + F.col("_before")).alias("total"),
                    F.coalesce("next_seq", "_next").alias("next_seq")))


def boards_over_time(deltas: DataFrame, last_seq: int, n: int = 10) -> DataFrame:
    """``at_seq, board``: the top ``n`` movies by running total after each numbered append, ties by movie id.

    ``deltas`` has ``seq``, ``movie_id`` and ``delta``, what an append adds to
    a movie. Totals only grow, which bounds the work:

    * a movie can be on board ``i`` only if, at its last update ``j <= i``,
      it was among the top ``n`` of the movies updated at ``j`` (otherwise
      ``n`` movies updated at ``j`` beat it then and still beat it at ``i``);
      so at most ``n`` candidate (movie, total) spans start per append;
    * the ``n``-th total among the candidates starting at ``j`` is a lower
      bound for the board's ``n``-th total at every later append; once the
      running maximum of these bounds exceeds a candidate's total, ``n``
      movies beat it until its next update, so it is expanded only up to
      that append.

    Running totals go block by block, the candidates are kept in a
    checkpoint, and the running bound and the append where it passes each
    candidate's total are distributed scans.

    Appends that each update few movies bound little by themselves. So with
    more than ``APPENDS_PER_STEP`` of them, boards are first found in steps
    of that many, and the ``n``-th total of each bounds what follows it.
    """
    segments = running_movie_totals(deltas)
    # Only the top n of each append's updated movies can ever reach a board.
    candidates = top_k_per_group(segments, ["seq"], [F.desc("total"), F.asc("movie_id")], n, "upd_rank")
    spans = candidates.select("movie_id", F.col("seq").alias("start_seq"), "total", "upd_rank",
                              F.coalesce(F.col("next_seq") - 1, F.lit(last_seq)).alias("end_seq")).checkpoint()

    # The n-th candidate total of an append bounds every later board's n-th total from below.
    nth = spans.where(F.col("upd_rank") == n).select(F.col("start_seq").alias("seq"), F.col("total").alias("nth"))
    if last_seq > APPENDS_PER_STEP:
        step = F.ceil(F.col("seq") / APPENDS_PER_STEP)
        steps = deltas.groupBy(step.alias("seq"), "movie_id").agg(F.sum("delta").alias("delta"))
        coarse = boards_over_time(steps, -(-last_seq // APPENDS_PER_STEP), n).where(F.size("board") == n)
        nth = nth.union(coarse.select(F.col("at_seq") * APPENDS_PER_STEP, F.element_at("board", n)["total"]))
    bounds = running_extreme(nth, ["seq"], "nth", "bound", "max")
    # Scanning candidates and bounds from the largest value down, the smallest append number
    # seen so far among bounds is the first append whose bound exceeds the candidate's total
    # (a bound equal to the total sorts after it and does not count).
    probes = spans.select(F.col("total").alias("value"), F.lit(0).alias("is_bound"), "movie_id", "start_seq",
                          "end_seq", F.lit(None).cast("bigint").alias("at"))
    marks = bounds.select(F.col("bound").alias("value"), F.lit(1).alias("is_bound"),
                          F.lit(None).cast("bigint").alias("movie_id"), F.lit(None).cast("bigint").alias("start_seq"),
                          F.lit(None).cast("bigint").alias("end_seq"), F.col("seq").alias("at"))
    order = [F.desc("value"), F.asc("is_bound"), F.asc("movie_id"), F.asc("start_seq"), F.asc("at")]
    cut = running_extreme(probes.unionByName(marks), order, "at", "cut", "min").where(F.col("is_bound") == 0)
    live = (cut.withColumn("last_seq", F.least(F.col("end_seq"), F.col("cut") - 1))
            .where(F.col("last_seq") >= F.col("start_seq"))
            .select("movie_id", F.col("value").alias("total"),
                    F.explode(F.sequence("start_seq", "last_seq")).alias("at_seq")))

    return (top_k_per_group(live, ["at_seq"], [F.desc("total"), F.asc("movie_id")], n, "pos")
            .groupBy("at_seq")
            .agg(F.array_sort(F.collect_list(F.struct("pos", "movie_id", "total"))).alias("board")))


def leaderboard_changes(history: DataFrame, n: int = 10) -> DataFrame:
    """After each append, would the cumulative top-``n`` board have changed?

    The board after append ``i`` ranks every movie by the sum of its rows in
    appends ``1..i``. Appends are numbered by a distributed sort, and each
    board is compared with the previous one through an equi-join.
    """
    appends = with_sequence(history.select(*APPEND_KEY).distinct(), APPEND_ORDER, "seq")
    deltas = (history.groupBy(*APPEND_KEY, "movie_id").agg(F.sum("click_count").alias("delta"))
              .join(appends, APPEND_KEY))
    boards = boards_over_time(deltas, appends.agg(F.max("seq")).first()[0], n)
    previous = boards.select((F.col("at_seq") + 1).alias("at_seq"), F.col("board").alias("prev_board"))
    compared = (appends.join(boards, appends.seq == boards.at_seq, "left")
                .join(previous, "at_seq", "left"))
    leader = F.try_element_at("board", F.lit(1))
    changed = (F.col("seq") == 1) | ~F.col("board").eqNullSafe(F.col("prev_board"))
    return compared.select(
        "written_at", "run_id", "batch_id",
        F.coalesce(F.size("board"), F.lit(0)).cast("int").alias("board_size"),
        leader["movie_id"].alias("leader_movie_id"),
        leader["total"].alias("leader_total"),
        changed.alias("changed"))
