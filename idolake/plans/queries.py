"""Named jobs of the lake: each is a function of ``(spark, root)`` that
reads the landing tables under ``root`` and returns a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.inference import infer_types, union_type
from ..functions.links import link_problem
from ..functions.nulls import map_null_tokens
from ..functions.text import normalise_key
from ..operators import star
from ..operators.cleaning import LINE, null_token_cells, surplus_copies
from ..operators.cleaning import duplicate_count as count_duplicates
from ..operators.graph import connected_components
from ..session import shuffles_for, stored, work_dir
from ..sources.csv import COMMA, read_csv, write_csv
from ..sources.tables import INVENTORY, LISTING_TABLES, RESPONSES, read_table
from . import lake as lake_jobs
from . import reports
from .layers import (group_dim, group_rows, idol_dim, idol_rows, latest, parsed_responses,
                     silver, silver_video_ids, video_dim, video_facts)


# ---------------------------------------------------------------- silver and metrics

def dedup_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver music videos: null tokens mapped, first copy of each row kept."""
    return silver(spark, root, "music_videos")


def normalise_artist_names(spark: SparkSession, root: str) -> DataFrame:
    """Each silver video's artist and its join key."""
    v = silver(spark, root, "music_videos")
    return v.select(LINE, "artist", normalise_key(F.col("artist")).alias("artist_key"))


def extract_video_ids(spark: SparkSession, root: str) -> DataFrame:
    """The platform video id of every silver video link."""
    return silver_video_ids(spark, root).select(LINE, "video_url", "video_id")


def invalid_video_links(spark: SparkSession, root: str) -> DataFrame:
    """Silver video rows whose link gives no usable id, with the reason."""
    v = silver(spark, root, "music_videos")
    r = v.select(LINE, "video_url", link_problem(F.col("video_url")).alias("reason"))
    return r.where(F.col("reason").isNotNull())


def parse_video_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Every stored response turned into counts, or NULLs when unusable."""
    return parsed_responses(spark, root).select(
        "video_id", "fetched_at", "landed_at", "views", "likes", "comments", "usable")


def latest_video_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The latest usable metrics per video id."""
    return latest(spark, root)


def metric_fetch_failures(spark: SparkSession, root: str) -> DataFrame:
    """Unusable stored responses by reason, with the video ids affected."""
    p = parsed_responses(spark, root).where(~F.col("usable"))
    return p.groupBy("reason").agg(F.count(F.lit(1)).alias("responses"),
                                   F.count_distinct("video_id").alias("videos"))


def fetch_missing_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Ids listed in silver videos that still have no usable response."""
    ids = silver_video_ids(spark, root).where(F.col("video_id").isNotNull())
    per = ids.groupBy("video_id").agg(F.count(F.lit(1)).alias("listings"))
    usable = latest(spark, root).select("video_id")
    return per.join(usable, "video_id", "left_anti")


# ---------------------------------------------------------------- star schema

def video_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Gold video dimension: silver videos numbered by line, with metrics, normalised artist and
    engagement ratio."""
    with shuffles_for(read_table(spark, root, "music_videos"), read_table(spark, root, RESPONSES)):
        return stored(video_dim(spark, root), "video-dimension")


def group_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Gold group dimension: boy and girl groups tagged, numbered per source, stacked, names
    normalised."""
    return group_dim(spark, root)


def idol_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Gold idol dimension: silver idols numbered by line, stage name renamed."""
    return idol_dim(spark, root)


def video_group_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every (video, group) pair whose normalised names match, before incomplete rows are
    dropped."""
    m = star.match_videos_to_groups(video_dim(spark, root), group_dim(spark, root))
    return m.select("id_video", "genre", "id_group", "nom_du_groupe", "vues", "likes",
                    "ratio_engagement")


def star_facts(spark: SparkSession, root: str) -> DataFrame:
    """The fact table: complete (video, group) matches with the six fact columns."""
    return star.facts(video_dim(spark, root), group_dim(spark, root))


# ---------------------------------------------------------------- reports

def videos_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Music videos published each year, with or without metrics."""
    return reports.videos_per_year(video_facts(spark, root))


def yearly_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Views per publication year with the mean per-video and the pooled engagement ratio."""
    return reports.yearly_engagement(video_facts(spark, root))


def genre_performance(spark: SparkSession, root: str) -> DataFrame:
    """Boy groups against girl groups: matched video rows, views and likes."""
    return reports.genre_performance(video_facts(spark, root), group_rows(spark, root))


def top_groups(spark: SparkSession, root: str) -> DataFrame:
    """The ten groups with the most views over their matched videos."""
    return reports.top_groups(video_facts(spark, root), group_dim(spark, root))


def top_groups_per_year(spark: SparkSession, root: str) -> DataFrame:
    """The three groups with the most views in each publication year."""
    return reports.top_groups_per_year(video_facts(spark, root), group_dim(spark, root))


def genre_yearly_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Views, likes and mean engagement ratio per genre and publication year."""
    return reports.genre_yearly_engagement(video_facts(spark, root), group_rows(spark, root))


def top_videos(spark: SparkSession, root: str) -> DataFrame:
    """The ten most viewed video rows with artist and link."""
    return reports.top_videos(video_facts(spark, root))


def idols_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Idols per country as stored, with each country's share."""
    return reports.idols_by_country(idol_rows(spark, root))


def idols_by_country_and_gender(spark: SparkSession, root: str) -> DataFrame:
    """Idols per country and gender as stored."""
    return reports.idols_by_country_and_gender(idol_rows(spark, root))


def group_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of each debut-year cohort of groups that is still active."""
    return reports.group_survival(group_rows(spark, root))


def survival_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Cohort survival split into boy and girl groups."""
    return reports.group_survival(group_rows(spark, root), by_genre=True)


def unmatched_artists(spark: SparkSession, root: str) -> DataFrame:
    """Video artists that match no group name, with their rows and views."""
    return reports.unmatched_artists(video_facts(spark, root), group_rows(spark, root))


def groups_without_videos(spark: SparkSession, root: str) -> DataFrame:
    """Groups whose normalised name matches no listed video."""
    return reports.groups_without_videos(group_dim(spark, root), video_facts(spark, root))


def idols_per_group(spark: SparkSession, root: str) -> DataFrame:
    """Listed idols per group, matching idol group names after normalisation."""
    return reports.idols_per_group(group_dim(spark, root), idol_rows(spark, root))


def company_performance(spark: SparkSession, root: str) -> DataFrame:
    """Groups, matched video rows and views per management company."""
    return reports.company_performance(video_facts(spark, root), group_dim(spark, root))


def duplicate_video_links(spark: SparkSession, root: str) -> DataFrame:
    """Video ids listed on several silver rows, with the number of distinct artists."""
    return reports.duplicate_video_links(silver_video_ids(spark, root))


def group_view_share(spark: SparkSession, root: str) -> DataFrame:
    """Each group's share of its genre's views."""
    return reports.group_view_share(video_facts(spark, root), group_dim(spark, root))


def group_rank_in_debut_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Each group's rank by views among groups of its debut year."""
    return reports.group_rank_in_debut_cohort(video_facts(spark, root), group_dim(spark, root))


def cumulative_views_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Running total of views by publication year per genre."""
    return reports.cumulative_views_by_year(video_facts(spark, root), group_rows(spark, root))


def group_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """First and last publication year of each group's videos."""
    return reports.group_activity_span(video_facts(spark, root), group_dim(spark, root))


def video_release_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Longest pause between consecutive release dates of each group."""
    return reports.video_release_gaps(video_facts(spark, root), group_dim(spark, root))


def views_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Video rows and views by order of magnitude of the view count."""
    return reports.views_distribution(video_facts(spark, root))


def approx_view_quantiles_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of views per genre."""
    return reports.approx_view_quantiles_by_genre(video_facts(spark, root), group_dim(spark, root))


def view_trend_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of log10 views against publication year per genre."""
    return reports.view_trend_regression(video_facts(spark, root), group_rows(spark, root))


def popularity_model(spark: SparkSession, root: str) -> DataFrame:
    """Factors of popularity: per-level mean log10 views, effects and explained variance."""
    return reports.popularity_factors(video_facts(spark, root), group_rows(spark, root))


# ---------------------------------------------------------------- profiling


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_token_mapping(spark: SparkSession, root: str) -> DataFrame:
    """Every text cell of the raw listings that reads as missing."""
    return _union([null_token_cells(read_table(spark, root, t), t) for t in LISTING_TABLES])


def union_type_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Per column of the two group listings: each side's type and the type of
    their union by name."""
    boy = dict(infer_types(map_null_tokens(read_table(spark, root, "boy_groups"))))
    girl_list = infer_types(map_null_tokens(read_table(spark, root, "girl_groups")))
    girl = dict(girl_list)
    names = list(boy) + [c for c, _ in girl_list if c not in boy]
    rows = [(c, boy.get(c), girl.get(c), union_type(boy.get(c), girl.get(c))) for c in names]
    return spark.createDataFrame(
        rows, "column_name string, boy_type string, girl_type string, union_type string")


def approx_distinct_videos_per_artist(spark: SparkSession, root: str) -> DataFrame:
    """Distinct links per normalised artist, from a theta sketch; an artist
    whose rows carry no link has 0."""
    v = video_facts(spark, root).where(F.col("artist").isNotNull())
    return v.groupBy("artist").agg(F.coalesce(F.theta_sketch_estimate(
        F.theta_sketch_agg("lien_video", 14)).cast("double"), F.lit(0.0)).alias("links"))


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each listing that repeat a row with a smaller line number."""
    return _union([count_duplicates(map_null_tokens(read_table(spark, root, t)))
                   .select(F.lit(t).alias("table_name"), "duplicates") for t in LISTING_TABLES])


def duplicate_rows(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k surplus copies with the smallest line numbers per table, with the
    line of the kept copy.  The limit is the feature (a preview)."""
    frames = []
    for t in LISTING_TABLES:
        s = surplus_copies(map_null_tokens(read_table(spark, root, t)))
        frames.append(s.orderBy(LINE).limit(k).select(
            F.lit(t).alias("table_name"), LINE, F.col("kept_line_no")))
    return _union(frames)


def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of each listing after cleaning."""
    frames = []
    for t in LISTING_TABLES:
        s = silver(spark, root, t)
        frames.append(s.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(t).alias("table_name"), "rows", F.lit(len(s.columns)).cast("bigint")
            .alias("columns")))
    return _union(frames)


def preview_rows(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The first k music video rows in file order (the limit is the feature)."""
    from .layers import cleaned
    return cleaned(spark, root, "music_videos").orderBy(LINE).limit(k)


# ---------------------------------------------------------------- storage listing


# ---------------------------------------------------------------- group families

def group_family_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups linked by idols who belong to several groups."""
    return _families(spark, root, group_rows(spark, root))


def group_family_views(spark: SparkSession, root: str) -> DataFrame:
    """Views and complete matched video rows per group family, so groups
    linked by shared idols can be compared as one act.  ``rows`` counts
    complete (video, group) matches, so a video matching two groups of a
    family counts once per group, as in the matches; ``groups`` counts group
    rows.  Totals come from per-artist sums, joined to names, then summed
    per family."""
    groups = group_dim(spark, root)
    families = _families(spark, root, groups)
    per_group = reports.group_totals(video_facts(spark, root), groups).groupBy(
        "nom_du_groupe").agg(F.sum("n").alias("rows"), F.sum("views").alias("views"))
    group_rows = groups.where(F.col("nom_du_groupe").isNotNull()).groupBy("nom_du_groupe").agg(
        F.count(F.lit(1)).alias("group_rows"))
    per_name = (families.join(group_rows, "nom_du_groupe")
                .join(per_group, "nom_du_groupe", "left"))
    return per_name.groupBy("family").agg(
        F.max("family_size").alias("family_size"),
        F.sum("group_rows").cast("bigint").alias("groups"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("views"), F.lit(0)).cast("bigint").alias("views"))


def _families(spark: SparkSession, root: str, groups: DataFrame) -> DataFrame:
    nodes = groups.select(F.col("nom_du_groupe").alias("node")).where(F.col("node").isNotNull())
    idols = idol_rows(spark, root)
    other = F.explode(F.split(F.col("other_group"), ",", -1))
    edges = idols.where(F.col("group_name").isNotNull() & F.col("other_group").isNotNull()).select(
        normalise_key(F.col("group_name")).alias("src"), other.alias("o")).select(
        "src", normalise_key(F.col("o")).alias("dst"))
    comp = connected_components(nodes, edges)
    size = comp.groupBy("component").agg(F.count(F.lit(1)).alias("family_size"))
    return comp.join(size, "component").select(
        F.col("node").alias("nom_du_groupe"), F.col("component").alias("family"),
        F.col("family_size").cast("bigint"))


# ---------------------------------------------------------------- lake jobs


ENRICHED_COLUMNS = ("line_no", "published", "artist", "song_name", "native_song_name",
                    "director", "video_url", "video_type", "release", "views", "likes",
                    "comments")


def _sources(spark, root):
    return {t: (lambda t=t: read_table(spark, root, t)) for t in LISTING_TABLES}


def bronze_to_silver(spark: SparkSession, root: str) -> DataFrame:
    """Clean, store and profile every raw listing table; one status row each."""
    lake = lake_jobs.Lake(work_dir(spark, "lake"))
    status = lake_jobs.bronze_to_silver(spark, _sources(spark, root), lake)
    return spark.createDataFrame(status.collect(), status.schema)


def _silver_lake(spark, root, tables=LISTING_TABLES):
    lake = lake_jobs.Lake(work_dir(spark, "lake"))
    srcs = {t: f for t, f in _sources(spark, root).items() if t in tables}
    lake_jobs.bronze_to_silver(spark, srcs, lake, profile=False, raise_errors=True).collect()
    return lake


def enrich_videos(spark: SparkSession, root: str) -> DataFrame:
    """Silver videos with the latest usable metrics, stored in silver."""
    lake = _silver_lake(spark, root, ("music_videos",))
    return lake_jobs.enrich_videos(spark, read_table(spark, root, RESPONSES), lake)


def build_star(spark: SparkSession, root: str) -> DataFrame:
    """Silver to gold: dimensions and facts stored; returns the facts."""
    lake = _silver_lake(spark, root)
    lake_jobs.enrich_videos(spark, read_table(spark, root, RESPONSES), lake)
    return lake_jobs.build_star(spark, lake)


def publish_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold tables exported as ';' CSV with decimal commas; returns the facts
    as written (text)."""
    lake = _silver_lake(spark, root)
    lake_jobs.enrich_videos(spark, read_table(spark, root, RESPONSES), lake)
    lake_jobs.build_star(spark, lake)
    return lake_jobs.publish_gold(spark, lake)


def csv_write_comma(spark: SparkSession, root: str) -> DataFrame:
    """Silver videos written as comma CSV and read back with the same dialect."""
    s = silver(spark, root, "music_videos")
    path = work_dir(spark, "csv") + "/music_videos.csv"
    write_csv(s, path, COMMA)
    return read_csv(spark, path, s.schema, COMMA)


UPSERT_CUTOFF = "2026-12-15T00:00:00Z"  # an instant in UTC, whatever the session zone


def upsert_video_metrics(spark: SparkSession, root: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Enrich with the responses landed before ``cutoff``, store, then merge
    the responses landed from ``cutoff`` on into the stored table by id."""
    responses = read_table(spark, root, RESPONSES)
    at = F.lit(cutoff).cast("timestamp")
    before = responses.where(F.col("landed_at") < at)
    after = responses.where(F.col("landed_at") >= at)
    path = work_dir(spark, "enriched") + "/music_videos"
    lake_jobs.write_bucketed(lake_jobs.enriched_with_version(
        silver(spark, root, "music_videos"), before), path)
    lake_jobs.upsert_metrics(spark, path, after)
    return spark.read.parquet(path).select(*ENRICHED_COLUMNS)


def popularity_holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Factors of popularity ranked by how well they predict held-out videos."""
    return reports.holdout_accuracy(video_dim(spark, root), group_rows(spark, root))


def publish_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's six reports, each published as one CSV file."""
    videos = stored(video_facts(spark, root).select(
        "published", "artist", "vues", "likes", "ratio_engagement"), "dashboard-videos")
    groups = stored(group_dim(spark, root), "dashboard-groups")
    return lake_jobs.publish_dashboard(spark, lake_jobs.Lake(work_dir(spark, "lake")), {
        "yearly_engagement": ("year", reports.yearly_engagement(videos)),
        "videos_per_year": ("year", reports.videos_per_year(videos)),
        "genre_performance": ("genre", reports.genre_performance(videos, groups)),
        "top_groups": ("rank", reports.top_groups(videos, groups)),
        "idols_by_country": ("country", reports.idols_by_country(idol_rows(spark, root))),
        "group_survival": ("debut_year", reports.group_survival(groups)),
    })
