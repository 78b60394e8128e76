"""Profiles of the catalogue and the ratings.

Ratings are used as given unless a job says otherwise: repeated rows and
re-ratings all count and no range filter is applied.  A rating "counts" for
a movie when its ``movie_id`` and ``rating`` are both present.  Categories are
compared exactly as stored, and a null category is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.time import utc_date, utc_hour
from marquee.operators.common import global_top_k, one_row, top_k_per_group


def row_count(df: DataFrame) -> DataFrame:
    """``n_rows``: the number of rows, as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def distinct_users(ratings: DataFrame) -> DataFrame:
    """Users with at least one rating."""
    return ratings.select("user_id").distinct()


def counted_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with both a movie and a rating."""
    return ratings.where(F.col("movie_id").isNotNull() & F.col("rating").isNotNull())


def catalogue_ids(movies: DataFrame) -> DataFrame:
    """Distinct catalogue movie ids."""
    return movies.select("movie_id").distinct()


def movie_categories(movies: DataFrame) -> DataFrame:
    """Distinct ``(movie_id, category)`` pairs; a movie may have several."""
    return movies.select("movie_id", "category").distinct()


def per_movie_ratings(ratings: DataFrame) -> DataFrame:
    """Count, sum, mean, min and max of the counted ratings of each movie.

    Aggregating before any join keeps the join input at one row per movie
    and lets the aggregation combine partially, whatever the skew.
    """
    return (counted_ratings(ratings).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating"),
                 F.avg("rating").alias("avg_rating"), F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating")))


def category_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue movies, counted ratings and mean rating per category."""
    stats = per_movie_ratings(ratings).select("movie_id", "n_ratings", "sum_rating")
    return (movie_categories(movies).join(stats, "movie_id", "left")
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_movies"),
                 F.coalesce(F.sum("n_ratings"), F.lit(0)).alias("n_ratings"),
                 (F.sum("sum_rating") / F.sum("n_ratings")).alias("avg_rating")))


def movie_reputation(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating statistics for every distinct catalogue ``(movie_id, title)``."""
    stats = per_movie_ratings(ratings)
    return (movies.select("movie_id", "title").distinct()
            .join(stats, "movie_id", "left")
            .select("movie_id", "title",
                    F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
                    "avg_rating", "min_rating", "max_rating"))


def user_profiles(ratings: DataFrame) -> DataFrame:
    """Per user: number, mean and range of ratings, and first and last rating time."""
    return (ratings.where(F.col("rating").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"),
                 F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
                 F.timestamp_seconds(F.min("rated_at")).alias("first_rated"),
                 F.timestamp_seconds(F.max("rated_at")).alias("last_rated")))


def matrix_sparsity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Share of empty cells in the raters-by-catalogue-movies matrix."""
    cells = (counted_ratings(ratings).select("user_id", "movie_id").distinct()
             .join(catalogue_ids(movies), "movie_id", "left_semi"))
    matrix = cells.agg(F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_cells"))
    catalogue = movies.agg(F.count_distinct("movie_id").alias("n_movies"))
    row = one_row(matrix, catalogue)
    size = F.col("n_users") * F.col("n_movies")
    return row.select("n_users", "n_movies", "n_cells",
                      F.when(size > 0, F.lit(1.0) - F.col("n_cells") / size).alias("sparsity"))


HALF_STEPS = [x / 2 for x in range(1, 11)]  # 0.5, 1.0, ..., 5.0: the rating scale


def ratings_quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row of counts that validate the ratings before training.

    Ratings are read once: equal rows are counted first, then user and movie
    pairs, then movies, so the catalogue is joined to one row per movie.
    """
    def total(name: str, condition: Column | None = None) -> Column:
        value = F.col(name) if condition is None else F.when(condition, F.col(name))
        return F.coalesce(F.sum(value), F.lit(0))

    off_scale = F.col("rating").isNotNull() & ~F.col("rating").isin(HALF_STEPS)
    rows = ratings.groupBy(*ratings.columns).agg(F.count(F.lit(1)).alias("n"))
    pairs = rows.groupBy("user_id", "movie_id").agg(
        F.sum("n").alias("n_rows"), F.sum(F.col("n") - 1).alias("n_repeated_rows"),
        F.sum(F.when(F.col("rating").isNull(), F.col("n")).otherwise(0)).alias("n_null_rating"),
        F.sum(F.when(F.col("rated_at").isNull(), F.col("n")).otherwise(0)).alias("n_null_rated_at"),
        F.sum(F.when(off_scale, F.col("n")).otherwise(0)).alias("n_off_scale"),
        F.when(F.col("movie_id").isNotNull() & (F.count(F.lit(1)) >= 2), 1).otherwise(0).alias("n_multi_pairs"))
    counts = ["n_rows", "n_repeated_rows", "n_null_rating", "n_null_rated_at", "n_off_scale", "n_multi_pairs"]
    known = catalogue_ids(movies).withColumn("known", F.lit(True))
    per_movie = pairs.groupBy("movie_id").agg(*[total(c).alias(c) for c in counts]).join(known, "movie_id", "left")
    unknown = F.col("movie_id").isNotNull() & F.col("known").isNull()
    report = per_movie.agg(*[total(c).alias(c) for c in counts],
                           total("n_rows", F.col("movie_id").isNull()).alias("n_null_movie"),
                           total("n_rows", unknown).alias("n_unknown_movie"))
    return report.select("n_rows", "n_repeated_rows", "n_null_movie", "n_null_rating", "n_null_rated_at",
                         "n_off_scale", "n_unknown_movie", "n_multi_pairs")


def catalogue_conflicts(movies: DataFrame) -> DataFrame:
    """Catalogue ids listed more than once, with their distinct titles and categories.

    Null counts as one value; text is compared exactly.
    """
    def distinct_with_null(col: str):
        return (F.count_distinct(col) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0)))

    return (movies.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 distinct_with_null("title").alias("n_titles"),
                 distinct_with_null("category").alias("n_categories"))
            .where(F.col("n_rows") >= 2))


def movie_popularity_vs_reputation(movies: DataFrame, ratings: DataFrame, clicks: DataFrame) -> DataFrame:
    """Valid clicks next to rating count and mean for every catalogue movie."""
    click_counts = clicks.groupBy(F.col("movie_id").cast("bigint").alias("movie_id")).agg(
        F.count(F.lit(1)).alias("n_clicks"))
    rating_stats = (ratings.where(F.col("rating").isNotNull()).groupBy("movie_id")
                    .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")))
    return (catalogue_ids(movies)
            .join(click_counts, "movie_id", "left")
            .join(rating_stats, "movie_id", "left")
            .select("movie_id", F.coalesce("n_clicks", F.lit(0)).alias("n_clicks"),
                    F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"), "avg_rating"))


def category_click_share(clicks: DataFrame, movies: DataFrame) -> DataFrame:
    """Daily valid clicks per category and the category's share of the day.

    Clicks are first counted per (day, movie), so the joins and the skew of
    a hot movie are handled on aggregated rows; a click belongs to each of
    its movie's distinct non-null categories, or to the null category.
    """
    per_movie = (clicks.groupBy(utc_date(F.col("click_time")).alias("day"),
                                F.col("movie_id").cast("bigint").alias("movie_id"))
                 .agg(F.count(F.lit(1)).alias("n")))
    day_totals = per_movie.groupBy("day").agg(F.sum("n").alias("day_total"))
    categories = movie_categories(movies).where(F.col("category").isNotNull())
    return (per_movie.join(categories, "movie_id", "left")
            .groupBy("day", "category").agg(F.sum("n").alias("n_clicks"))
            .join(day_totals, "day")
            .select("day", "category", "n_clicks", (F.col("n_clicks") / F.col("day_total")).alias("share")))


def top_rated_per_user(ratings: DataFrame, k: int = 3) -> DataFrame:
    """Each user's ``k`` best-rated movies (highest rating per movie; ties by id)."""
    best = counted_ratings(ratings).groupBy("user_id", "movie_id").agg(F.max("rating").alias("best"))
    top = top_k_per_group(best, ["user_id"], [F.desc("best"), F.asc("movie_id")], k)
    return top.select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "best")


def approx_distinct_raters(ratings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per movie.

    Each movie's sketch is a few kilobytes whatever its number of raters,
    and partial sketches merge before the shuffle.  A relative standard
    error of 2 % keeps nearly all estimates within 5 %; small counts are
    corrected to near-exact values.
    """
    return (counted_ratings(ratings).groupBy("movie_id")
            .agg(F.approx_count_distinct("user_id", rsd).alias("est_raters")))


def category_value_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``category, rating, n_ratings``: counted ratings of each value in each category.

    Category membership is as in ``category_stats``; ratings are counted per
    movie and value first, so the join carries aggregated rows.
    """
    per_value = counted_ratings(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    return (per_value.join(movie_categories(movies), "movie_id")
            .groupBy("category", "rating").agg(F.sum("n").alias("n_ratings")))


def rating_quantiles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Median and 90th percentile rating per category: the least value that so many ratings don't exceed.

    Ranks come from running counts over the distinct rating values, which are few.
    """
    whole = Window.partitionBy("category")
    ranked = category_value_counts(ratings, movies).select(
        "category", "rating", F.sum("n_ratings").over(whole).alias("total"),
        F.sum("n_ratings").over(whole.orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)).alias("up_to"))

    def quantile(share: float) -> Column:
        return F.min(F.when(F.col("up_to") >= F.lit(share) * F.col("total"), F.col("rating")))

    return ranked.groupBy("category").agg(F.max("total").alias("n_ratings"), quantile(0.5).alias("median_rating"),
                                          quantile(0.9).alias("p90_rating"))


def monthly_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per UTC month of rating time: ratings, distinct raters and movies, mean rating.

    Ratings without a rating or a time are left out.
    """
    dated = ratings.where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
    month = F.trunc(utc_date(F.timestamp_seconds("rated_at")), "month")
    return (dated.groupBy(month.alias("month_start"))
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
                 F.count_distinct("movie_id").alias("n_movies"), F.avg("rating").alias("avg_rating")))


def top_rated_movies(ratings: DataFrame, n: int = 20, prior_weight: float = 10.0) -> DataFrame:
    """The ``n`` best movies by damped mean rating.

    The damped mean adds ``prior_weight`` pseudo-ratings at the overall mean
    of counted ratings, so a movie with two perfect ratings does not outrank
    one with hundreds of good ones.  Ties by movie id.
    """
    stats = per_movie_ratings(ratings)
    overall = counted_ratings(ratings).agg(F.avg("rating")).scalar()
    damped = (F.col("sum_rating") + F.lit(prior_weight) * overall) / (F.col("n_ratings") + F.lit(prior_weight))
    scored = stats.select("movie_id", "n_ratings", "avg_rating", damped.alias("damped_rating"))
    top = global_top_k(scored, [F.desc("damped_rating"), F.asc("movie_id")], n)
    return top.select(F.col("rank").cast("int").alias("rank"), "movie_id", "n_ratings", "avg_rating", "damped_rating")


def category_rating_histogram(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per category and rating value: counted ratings and their share of the category."""
    tagged = category_value_counts(ratings, movies)
    totals = (tagged.groupBy(F.col("category").alias("total_category"))
              .agg(F.sum("n_ratings").alias("category_total")))
    # Null is a category of its own, so the categories are matched null-safely.
    return (tagged.join(totals, F.col("category").eqNullSafe(F.col("total_category")))
            .select("category", "rating", "n_ratings", (F.col("n_ratings") / F.col("category_total")).alias("share")))


def hourly_top_categories(clicks: DataFrame, movies: DataFrame, n: int = 5) -> DataFrame:
    """Per UTC event hour, the ``n`` categories with the most valid clicks.

    Category membership is as in ``category_click_share`` (every distinct
    non-null category of the movie, else null).  Clicks are counted per
    (hour, movie) before the join, so a hot movie costs one row per hour.
    """
    per_movie = (clicks.groupBy(utc_hour(F.col("click_time")).alias("hour_start"),
                                F.col("movie_id").cast("bigint").alias("movie_id"))
                 .agg(F.count(F.lit(1)).alias("n")))
    categories = movie_categories(movies).where(F.col("category").isNotNull())
    per_category = (per_movie.join(categories, "movie_id", "left")
                    .groupBy("hour_start", "category").agg(F.sum("n").alias("click_count")))
    top = top_k_per_group(per_category, ["hour_start"], [F.desc("click_count"), F.asc_nulls_last("category")], n)
    return top.select("hour_start", F.col("rank").cast("int").alias("rank"), "category", "click_count")


def category_board_changes(top: DataFrame) -> DataFrame:
    """One row per hour of ``hourly_top_categories``: the board's size and leader, and whether the board changed.

    Only the order of the categories counts, compared with the previous hour
    that has clicks; the first hour is changed.  The comparison runs over one
    short row per hour.
    """
    entries = F.array_sort(F.collect_list(F.struct("rank", "category", "click_count")))
    boards = top.groupBy("hour_start").agg(entries.alias("board"))
    names = F.transform("board", lambda e: F.struct(e["category"].alias("category")))
    before = F.lag(names).over(Window.orderBy("hour_start"))
    leader = F.col("board")[0]
    return boards.select("hour_start", F.size("board").alias("board_size"), leader["category"].alias("leader_category"),
                         leader["click_count"].alias("leader_clicks"), (~names.eqNullSafe(before)).alias("changed"))


def clean_catalogue(movies: DataFrame) -> DataFrame:
    """One row per movie, with its smallest title and one spelling for each category.

    Outer spaces go, and empty text is null.  Categories that differ only in
    case take the spelling that most rows use, ties going to the smallest.
    """
    def tidy(name: str):
        return F.nullif(F.trim(name), F.lit("")).alias(name)

    rows = movies.select("movie_id", tidy("title"), tidy("category")).withColumn("folded", F.lower("category"))
    used = rows.where(F.col("folded").isNotNull()).groupBy("folded", "category").agg(F.count(F.lit(1)).alias("n"))
    spelling = used.groupBy("folded").agg(F.min(F.struct(-F.col("n"), "category"))["category"].alias("spelling"))
    narrow = rows.groupBy("movie_id", "folded").agg(F.min("title").alias("title"))
    return (narrow.join(spelling, "folded", "left").groupBy("movie_id")
            .agg(F.min("title").alias("title"), F.min("spelling").alias("category")))


def rating_fault(movie_id: Column, rating: Column) -> Column:
    """Why a rating is unusable: ``no_movie``, ``no_rating`` or ``off_scale``; null if it is usable."""
    return (F.when(movie_id.isNull(), "no_movie").when(rating.isNull(), "no_rating")
            .when(~rating.isin(HALF_STEPS), "off_scale"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest usable rating per movie; a rating without a time is older than any, the highest wins a tie."""
    usable = ratings.where(rating_fault(F.col("movie_id"), F.col("rating")).isNull())
    latest = usable.groupBy("user_id", "movie_id").agg(F.max(F.struct("rated_at", "rating")).alias("latest"))
    return latest.select("user_id", "movie_id", "latest.rating", "latest.rated_at")


def movie_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per movie and UTC month: counted ratings, their mean, and the change
    against the movie's previous month with ratings (null for its first).

    Ratings are aggregated per (movie, month) first; the comparison is a
    window over one movie's months, a few dozen rows whatever the volume.
    """
    dated = counted_ratings(ratings).where(F.col("rated_at").isNotNull())
    month = F.trunc(utc_date(F.timestamp_seconds("rated_at")), "month")
    monthly = (dated.groupBy("movie_id", month.alias("month_start"))
               .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")))
    previous = F.lag("avg_rating").over(Window.partitionBy("movie_id").orderBy("month_start"))
    return monthly.withColumn("change", F.col("avg_rating") - previous)
