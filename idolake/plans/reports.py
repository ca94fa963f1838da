"""Reports behind the dashboard: trends by year, genre and group performance,
geography, cohort survival and popularity factors.

Inputs are the gold dimensions.  Reports that only need totals per group
first aggregate the videos per normalised artist (and year where needed) and
then join those small per-artist rows to the groups: a group's name is its
join key, so a group's total is exactly its name's total.  This keeps the
hot artist (one name may hold a large share of all videos) out of the join
-- partial aggregation collapses it on the map side -- and turns a
millions-of-rows join into one of distinct names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import release_date, year_of
from ..functions.links import video_id
from ..functions.text import normalise_key, strip_space
from ..operators.similar import one_error_apart
from ..session import stored

GROUP_KEY = ["genre", "id_group"]


def _complete(videos: DataFrame) -> Column:
    return (F.col("vues").isNotNull() & F.col("likes").isNotNull()
            & F.col("ratio_engagement").isNotNull())


def _join_groups(per_artist: DataFrame, groups: DataFrame,
                 group_cols=("genre", "id_group", "nom_du_groupe")) -> DataFrame:
    """Per-artist rows joined to every group of that name (NULL matches NULL)."""
    g = groups.select(*group_cols)
    return per_artist.join(g, per_artist["artist"].eqNullSafe(g["nom_du_groupe"]), "inner")


def artist_totals(videos: DataFrame, by_year: bool = False, complete: bool = True) -> DataFrame:
    """Per artist (and publication year): row count and sums of the measures,
    over complete rows only unless ``complete`` is False."""
    v = videos.where(_complete(videos)) if complete else videos
    keys = [F.col("artist")]
    if by_year:
        keys.append(year_of(F.col("published")).alias("year"))
    return v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("vues").alias("views"),
        F.sum("likes").alias("likes"), F.sum("ratio_engagement").alias("ratio_sum"))


def group_totals(videos: DataFrame, groups: DataFrame, by_year: bool = False) -> DataFrame:
    """(genre, id_group, nom_du_groupe[, year], n, views, likes, ratio_sum)
    over complete matched rows; without ``id_group`` if the groups are not numbered."""
    columns = [c for c in ("genre", "id_group", "nom_du_groupe") if c in groups.columns]
    return _join_groups(artist_totals(videos, by_year), groups, columns)


# ---------------------------------------------------------------- by year

def videos_per_year(videos: DataFrame) -> DataFrame:
    """Video rows per publication year (NULL year its own row), with or without metrics."""
    return (videos.groupBy(year_of(F.col("published")).alias("year"))
            .agg(F.count(F.lit(1)).alias("videos")))


def yearly_engagement(videos: DataFrame) -> DataFrame:
    """Per publication year: rows, total views, mean per-video ratio and pooled
    ratio (likes over views of rows with views > 0 and likes present)."""
    pooled_rows = (F.col("vues") > 0) & F.col("likes").isNotNull()
    return (videos.groupBy(year_of(F.col("published")).alias("year")).agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("vues").cast("bigint").alias("total_views"),
        F.avg("ratio_engagement").alias("mean_ratio"),
        F.sum(F.when(pooled_rows, F.col("likes"))).alias("__l"),
        F.sum(F.when(pooled_rows, F.col("vues"))).alias("__v"))
        .select("year", "videos", "total_views", "mean_ratio",
                F.try_divide(F.col("__l").cast("double"), F.col("__v").cast("double"))
                .alias("pooled_ratio")))


# ---------------------------------------------------------------- by genre and group

def genre_performance(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Per genre: complete matched rows, views and likes (from per-artist totals)."""
    t = group_totals(videos, groups)
    return t.groupBy("genre").agg(F.sum("n").cast("bigint").alias("rows"),
                                  F.sum("views").cast("bigint").alias("views"),
                                  F.sum("likes").cast("bigint").alias("likes"))


def _per_group_views(videos: DataFrame, groups: DataFrame) -> DataFrame:
    return group_totals(videos, groups).select(
        "genre", "id_group", "nom_du_groupe", F.col("n").alias("rows"),
        F.col("views").cast("bigint").alias("views"))


def top_groups(videos: DataFrame, groups: DataFrame, k: int = 10) -> DataFrame:
    """The k groups with the most views over complete matched rows; ties by
    genre then id_group.  The limit is the feature: a top-k report."""
    per = _per_group_views(videos, groups)
    top = per.orderBy(F.desc("views"), "genre", "id_group").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("views"), "genre", "id_group"))
    return top.select(rank.cast("bigint").alias("rank"), "genre", "id_group",
                      "nom_du_groupe", F.col("views").alias("total_views"))


def top_groups_per_year(videos: DataFrame, groups: DataFrame, k: int = 3) -> DataFrame:
    """The k groups with the most views in each year; ties by genre, id_group."""
    per = group_totals(videos, groups, by_year=True).where(F.col("year").isNotNull())
    w = Window.partitionBy("year").orderBy(F.desc("views"), "genre", "id_group")
    ranked = per.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "year", F.col("rank").cast("bigint"), "genre", "id_group", "nom_du_groupe",
        F.col("views").cast("bigint").alias("views"))


def genre_yearly_engagement(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Per genre and year: rows, views, likes and mean engagement ratio."""
    t = group_totals(videos, groups, by_year=True)
    return t.groupBy("genre", "year").agg(
        F.sum("n").cast("bigint").alias("rows"), F.sum("views").cast("bigint").alias("views"),
        F.sum("likes").cast("bigint").alias("likes"),
        (F.sum("ratio_sum") / F.sum("n")).alias("mean_ratio"))


def cumulative_views_by_year(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Views per genre and year with the running total over years."""
    t = group_totals(videos, groups, by_year=True).where(F.col("year").isNotNull())
    per = t.groupBy("genre", "year").agg(F.sum("views").cast("bigint").alias("views"))
    w = Window.partitionBy("genre").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return per.select("genre", "year", "views",
                      F.sum("views").over(w).cast("bigint").alias("cumulative_views"))


def group_view_share(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Each group's views and share of its genre's views (two genre totals are
    broadcast)."""
    per = _per_group_views(videos, groups)
    totals = per.groupBy("genre").agg(F.sum("views").alias("__genre_views"))
    return (per.join(F.broadcast(totals), "genre")
            .select("genre", "id_group", "nom_du_groupe", "views",
                    F.try_divide(F.col("views").cast("double"),
                                 F.col("__genre_views").cast("double")).alias("share")))


def group_rank_in_debut_cohort(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Rank of each group's views among groups of its debut year (ties share
    a rank; NULL years form one cohort)."""
    per = _per_group_views(videos, groups)
    debut = groups.select("genre", "id_group", year_of(F.col("debut")).alias("debut_year"))
    joined = per.join(debut, GROUP_KEY)
    w = Window.partitionBy("debut_year").orderBy(F.desc("views"))
    return joined.select("genre", "id_group", "debut_year", "views",
                         F.rank().over(w).cast("bigint").alias("cohort_rank"))


def company_performance(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Per company as stored: group rows, complete matched rows and views."""
    per = _per_group_views(videos, groups).select(*GROUP_KEY, "rows", "views")
    g = groups.select(*GROUP_KEY, "company").join(per, GROUP_KEY, "left")
    return g.groupBy("company").agg(
        F.count(F.lit(1)).alias("groups"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("views"))


def group_activity_span(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Per matched group: video rows and first, last and span of publication years."""
    per_artist = videos.groupBy("artist").agg(
        F.count(F.lit(1)).alias("videos"),
        F.min(year_of(F.col("published"))).alias("first_year"),
        F.max(year_of(F.col("published"))).alias("last_year"))
    j = _join_groups(per_artist, groups, ("genre", "id_group", "nom_du_groupe"))
    return j.select("genre", "id_group", F.col("videos").cast("bigint"), "first_year",
                    "last_year", (F.col("last_year") - F.col("first_year")).alias("span_years"))


def video_release_gaps(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Longest pause between consecutive distinct release dates per group.

    Distinct (artist, date) pairs are bounded by the calendar, so the
    per-artist window stays small even for the hottest artist."""
    dated = videos.select("artist", release_date(F.col("published")).alias("d"))
    distinct_dates = dated.where(F.col("d").isNotNull()).distinct()
    w = Window.partitionBy("artist").orderBy("d")
    gaps = distinct_dates.select("artist", "d", F.datediff("d", F.lag("d").over(w)).alias("gap"))
    per_date = gaps.groupBy("artist").agg(F.count(F.lit(1)).alias("dates"),
                                          F.max("gap").alias("longest_gap_days"))
    artists = videos.select("artist").distinct()
    per_artist = artists.join(per_date, artists["artist"].eqNullSafe(per_date["artist"]), "left") \
        .select(artists["artist"], "dates", "longest_gap_days")
    j = _join_groups(per_artist, groups)
    return j.select("genre", "id_group",
                    F.coalesce(F.col("dates"), F.lit(0)).cast("bigint").alias("dates"),
                    F.when(F.col("dates") >= 2, F.col("longest_gap_days")).cast("bigint")
                    .alias("longest_gap_days"))


def approx_view_quantiles_by_genre(videos: DataFrame, groups: DataFrame, k: int = 2048) -> DataFrame:
    """Median and 90th percentile of views per genre over complete matched rows.

    One quantile sketch per artist is joined to the groups and merged per genre, so
    the hot artist crosses the join as one row.  The rank error is about 0.1 % at the
    default size ``k``; with fewer than ``k`` rows the result is exact."""
    per_artist = videos.where(_complete(videos)).groupBy("artist").agg(
        F.kll_sketch_agg_bigint(F.col("vues").cast("bigint"), k).alias("__views"))
    merged = _join_groups(per_artist, groups, ("genre", "nom_du_groupe")).groupBy("genre").agg(
        F.kll_merge_agg_bigint("__views", k).alias("__views"))
    return merged.select("genre", *[
        F.kll_sketch_get_quantile_bigint("__views", F.lit(p)).cast("double").alias(name)
        for name, p in (("p50", 0.5), ("p90", 0.9))])


def view_trend_regression(videos: DataFrame, groups: DataFrame, center: int = 2000) -> DataFrame:
    """Least-squares line of log10(views) against publication year per genre.

    Sufficient statistics (n, sums of x, y, xy, xx, with years centred for
    precision) are summed per artist, joined to the groups and summed per
    genre, so only a handful of numbers per artist cross the shuffle."""
    v = videos.where(_complete(videos) & (F.col("vues") > 0))
    x = (year_of(F.col("published")) - F.lit(center)).cast("double")
    y = F.log10(F.col("vues").cast("double"))
    v = v.select("artist", x.alias("x"), y.alias("y")).where(F.col("x").isNotNull())
    per_artist = v.groupBy("artist").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.min("x").alias("minx"), F.max("x").alias("maxx"))
    j = _join_groups(per_artist, groups, ("genre", "nom_du_groupe"))
    s = j.groupBy("genre").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxy", "sxx")],
                               F.min("minx").alias("minx"), F.max("maxx").alias("maxx"))
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(F.col("minx") < F.col("maxx"),
                   (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den)
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("n") - slope * F.lit(center)
    return s.select("genre", F.col("n").cast("bigint").alias("rows"), slope.alias("slope"),
                    intercept.alias("intercept"))


def popularity_factors(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Which attributes go with popular videos.

    Over complete matched rows with views > 0, per factor and level: video
    rows, mean log10 views, the level's effect (its mean minus the overall
    mean) and the factor's eta squared (share of the variance of log10 views
    explained by the factor's levels).  Factors: genre, debut year and
    company of the group; release and video type of the video.

    Videos are summed per artist, release and type before the join, so the hot
    artist crosses it as a few rows.
    """
    y = F.log10(F.col("vues").cast("double"))
    sums = videos.where(_complete(videos) & (F.col("vues") > 0)).groupBy("artist", "release", "video_type").agg(
        F.count(F.lit(1)).alias("videos"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy"))
    g = groups.select("genre", "nom_du_groupe", "company",
                      year_of(F.col("debut")).cast("string").alias("debut_year"))
    rows = sums.join(g, sums["artist"].eqNullSafe(g["nom_du_groupe"]), "inner")
    factors = ("genre", "debut_year", "company", "release", "video_type")
    levels = rows.select("videos", "sy", "syy", F.explode(F.array(*[
        F.struct(F.lit(name).alias("factor"), F.col(name).cast("string").alias("level"))
        for name in factors])).alias("f")).groupBy("f.factor", "f.level").agg(
        *[F.sum(c).alias(c) for c in ("videos", "sy", "syy")])
    wf = Window.partitionBy("factor")
    tot_n = F.sum("videos").over(wf)
    tot_y = F.sum("sy").over(wf)
    tot_yy = F.sum("syy").over(wf)
    mean_all = tot_y / tot_n
    mean_level = F.col("sy") / F.col("videos")
    between = F.sum(F.col("videos") * F.pow(mean_level - mean_all, 2)).over(wf)
    total_ss = tot_yy - tot_y * tot_y / tot_n
    return levels.select(
        "factor", "level", "videos", mean_level.alias("mean_log10_views"),
        (mean_level - mean_all).alias("effect"),
        F.when(total_ss > 0, between / total_ss).alias("eta_squared"))


# ---------------------------------------------------------------- videos

def top_videos(videos: DataFrame, k: int = 10, order_col: str = "line_no") -> DataFrame:
    """The k most viewed rows, ties by file order.  Only the k winners get
    their ``id_video``: the number of rows at or before their line, counted
    by one aggregate of k conditional counts (partial per partition, nothing
    emitted per row).  The k winners are collected first; k is the feature."""
    top = (videos.where(F.col("vues").isNotNull()).orderBy(F.desc("vues"), order_col).limit(k)
           .select(order_col, "artist", "lien_video", "vues", "likes").collect())
    spark = videos.sparkSession
    schema = ("rank bigint, id_video bigint, artist string, lien_video string, vues bigint, "
              "likes bigint")
    if not top:
        return spark.createDataFrame([], schema)
    line = F.col(order_col)
    counts = videos.agg(*[F.count_if(line <= F.lit(r[order_col])).alias(f"c{i}")
                          for i, r in enumerate(top)]).first()
    rows = [(i + 1, counts[f"c{i}"], r["artist"], r["lien_video"], r["vues"], r["likes"])
            for i, r in enumerate(top)]
    return spark.createDataFrame(rows, schema)


def views_distribution(videos: DataFrame) -> DataFrame:
    """Rows and views per order of magnitude of the view count (-1 for zero)."""
    v = videos.where(F.col("vues").isNotNull())
    bucket = F.when(F.col("vues") == 0, F.lit(-1)).otherwise(
        F.length(F.abs(F.col("vues")).cast("string")) - 1).cast("bigint")
    return v.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("videos"), F.sum("vues").cast("bigint").alias("views"))


def unmatched_artists(videos: DataFrame, groups: DataFrame) -> DataFrame:
    """Artists equal to no group name, with their rows and views."""
    per = videos.where(F.col("artist").isNotNull()).groupBy("artist").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("vues").cast("bigint").alias("views"))
    names = groups.select(F.col("nom_du_groupe").alias("artist")).where(
        F.col("artist").isNotNull()).distinct()
    return per.join(names, "artist", "left_anti")


def groups_without_videos(groups: DataFrame, videos: DataFrame) -> DataFrame:
    """Named groups whose name is no video's artist."""
    artists = videos.select(F.col("artist").alias("nom_du_groupe")).where(
        F.col("nom_du_groupe").isNotNull()).distinct()
    return (groups.where(F.col("nom_du_groupe").isNotNull())
            .join(artists, "nom_du_groupe", "left_anti")
            .select("genre", "id_group", "nom_du_groupe"))


def duplicate_video_links(videos_with_ids: DataFrame) -> DataFrame:
    """Ids given by two or more silver rows, with the number of distinct
    normalised artists listing them."""
    v = videos_with_ids.where(F.col("video_id").isNotNull())
    per = v.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct(normalise_key(F.col("artist"))).alias("artists"))
    return per.where(F.col("listings") >= 2)


# ---------------------------------------------------------------- groups and idols

def _active(col: Column) -> Column:
    return F.coalesce(strip_space(F.lower(col)) == "yes", F.lit(False))


def is_active() -> Column:
    """Whether a row of the group dimension is still active."""
    return _active(F.col("active"))


def debut_year() -> Column:
    """The debut year of a row of the group dimension."""
    return year_of(F.col("debut"))


def group_survival(groups: DataFrame, by_genre: bool = False) -> DataFrame:
    """Per debut year (and genre): groups, active groups and their share."""
    keys = (["genre"] if by_genre else []) + [year_of(F.col("debut")).alias("debut_year")]
    return groups.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_if(_active(F.col("active"))).alias("active_groups")).withColumn(
        "survival", F.col("active_groups") / F.col("groups"))


def idols_by_country(idols: DataFrame) -> DataFrame:
    """Idols per country as stored and each country's share of all idols."""
    per = idols.groupBy("country").agg(F.count(F.lit(1)).alias("idols"))
    total = F.sum("idols").over(Window.partitionBy())
    return per.select("country", "idols", (F.col("idols") / total).alias("share"))


def idols_by_country_and_gender(idols: DataFrame) -> DataFrame:
    """Idols per (country, gender) as stored."""
    return idols.groupBy("country", "gender").agg(F.count(F.lit(1)).alias("idols"))


def idols_per_group(groups: DataFrame, idols: DataFrame) -> DataFrame:
    """Per group row: idols whose normalised group name equals the group's name."""
    per = (idols.select(normalise_key(F.col("group_name")).alias("__k"))
           .where(F.col("__k").isNotNull()).groupBy("__k").agg(F.count(F.lit(1)).alias("__n")))
    j = groups.join(per, groups["nom_du_groupe"] == per["__k"], "left")
    return j.select("genre", "id_group", "nom_du_groupe",
                    F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias("idols"))


def misspelled_artists(artists: DataFrame, groups: DataFrame) -> DataFrame:
    """Artist keys that match no group but are one typing error away from a
    group's name, with their number of rows in ``artists``."""
    names = groups.select("nom_du_groupe").where("nom_du_groupe is not null").distinct()
    unmatched = artists.where("artist is not null").groupBy("artist").agg(
        F.count(F.lit(1)).alias("videos")).join(
        names.withColumnRenamed("nom_du_groupe", "artist"), "artist", "left_anti")
    return one_error_apart(unmatched, "artist", names, "nom_du_groupe").select(
        "artist", "nom_du_groupe", "videos")


# ---------------------------------------------------------------- popularity, held out

def holdout_accuracy(videos: DataFrame, groups: DataFrame, every: int = 5) -> DataFrame:
    """How well each factor's level means predict log10 views of held-out videos.

    All listings of a video are held out together, when its first ``id_video``
    is divisible by ``every``.  Per factor: held-out rows, the error of the
    level means learnt from the other rows (``rmse``), that of their overall
    mean (``baseline_rmse``) and the factor's rank by ``rmse``.  Equal rows are
    counted before the groups join them, so a hot artist stays small."""
    v = stored(videos.where(_complete(videos)).select(
        "id_video", "artist", "release", "video_type", "vues",
        video_id(F.col("lien_video")).alias("video_id")), "measured-videos")
    held = v.groupBy("video_id").agg((F.min("id_video") % every == 0).alias("held"))
    counted = v.join(held, "video_id").groupBy(
        "artist", "release", "video_type", "vues", "held").agg(F.count(F.lit(1)).alias("listings"))
    alike = groups.groupBy("genre", "nom_du_groupe", "company", year_of(F.col("debut")).alias(
        "debut_year")).agg(F.count(F.lit(1)).alias("groups"))
    levels = F.array(*[F.struct(F.lit(name).alias("factor"), F.col(name).cast("string").alias("level"))
                       for name in ("genre", "company", "debut_year", "video_type", "release")])
    rows = stored(
        counted.join(alike, F.col("artist").eqNullSafe(F.col("nom_du_groupe")))
        .select("vues", "held", (F.col("listings") * F.col("groups")).alias("n"), F.explode(levels).alias("f"))
        .groupBy("f.factor", "f.level", "held", F.log10(F.col("vues").cast("double")).alias("y"))
        .agg(F.sum("n").alias("n")), "factor-levels")
    mean = F.sum(F.col("n") * F.col("y")) / F.sum("n")
    training = rows.where("not held")
    overall = F.lit(training.where("factor = 'genre'").agg(mean).first()[0]).cast("double")
    learnt = training.groupBy(F.col("factor").alias("of"), F.col("level").alias("at")).agg(mean.alias("mean"))
    tested = rows.where("held").join(
        learnt, (F.col("factor") == F.col("of")) & F.col("level").eqNullSafe(F.col("at")), "left")

    def rmse(predicted: Column) -> Column:
        return F.sqrt(F.sum(F.col("n") * F.pow(F.col("y") - predicted, 2)) / F.sum("n"))

    errors = tested.groupBy("factor").agg(
        F.sum("n").alias("rows"), rmse(F.coalesce("mean", overall)).alias("rmse"),
        rmse(overall).alias("baseline_rmse"))
    # One row per factor is left here.
    others = F.collect_list("rmse").over(Window.partitionBy())
    better = F.filter(others, lambda other: other < F.col("rmse") * (1 - 1e-9))
    return errors.withColumn("rank", (F.size(better) + 1).cast("bigint"))
