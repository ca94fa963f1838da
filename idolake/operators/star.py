"""The gold star schema: video, group and idol dimensions and the facts.

Dimensions number their rows densely in file order (by line number) with the
range-partitioned numbering of :mod:`.numbering`.  Group ids are numbered per
source, so (genre, id_group) identifies a group and id_group alone repeats.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.inference import spark_type_name, union_type
from ..functions.nulls import q
from ..functions.text import normalise_key
from .numbering import dense_number

BOY, GIRL = "Boy Group", "Girl Group"
FACT_COLUMNS = ("id_video", "nom_du_groupe", "vues", "likes", "ratio_engagement", "lien_video")


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by exact, case-sensitive name; names that are absent
    are ignored and every other column passes through unchanged.  Renaming
    is positional (``toDF``), so no name is resolved case-insensitively."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def tag_source(df: DataFrame, column: str, value: str) -> DataFrame:
    """Add a constant column naming the source of every row."""
    return df.withColumn(column, F.lit(value))


def engagement_ratio(likes, views):
    """likes / views when views > 0, else NULL (never NaN, not rounded)."""
    return F.when(views > 0, likes.cast("double") / views.cast("double"))


def video_dimension(enriched: DataFrame, order_col: str = "line_no",
                    artist_col: str = "artist", url_col: str = "video_url",
                    bounds_from: DataFrame | None = None) -> DataFrame:
    """Number enriched videos (``id_video``), normalise the artist, rename
    link and views (``lien_video``, ``vues``) and add ``ratio_engagement``.
    ``bounds_from`` optionally names the raw table (see ``dense_number``)."""
    numbered = dense_number(enriched, [order_col], "id_video", bounds_from=bounds_from)
    return video_measures(numbered, artist_col, url_col, keep=["id_video"] + enriched.columns)


def video_measures(enriched: DataFrame, artist_col: str = "artist", url_col: str = "video_url",
                   keep: list[str] | None = None) -> DataFrame:
    """The video dimension's columns without ``id_video``: normalised artist,
    renamed link and views, and the engagement ratio.  Reports that never
    show the id read this and skip the numbering shuffle."""
    renames = {url_col: "lien_video", "views": "vues"}
    cols = []
    for c in (keep or enriched.columns):
        if c == artist_col:
            cols.append(normalise_key(F.col(q(c))).alias(c))
        else:
            cols.append(F.col(q(c)).alias(renames.get(c, c)))
    cols.append(engagement_ratio(F.col("likes"), F.col("views")).alias("ratio_engagement"))
    return enriched.select(*cols)


def idol_dimension(idols: DataFrame, order_col: str = "line_no",
                   name_col: str = "stage_name", bounds_from: DataFrame | None = None) -> DataFrame:
    """Number silver idols in file order (``id_idol``) and rename the stage
    name to ``nom_idol``; nothing else changes."""
    numbered = dense_number(idols, [order_col], "id_idol", bounds_from=bounds_from)
    return rename_columns(numbered, {name_col: "nom_idol"})


def union_by_name(tables: list[DataFrame]) -> DataFrame:
    """Stack tables by column name.  A column missing on one side is NULL
    there; conflicting types widen bigint+double to double and anything else
    to text, so no value is lost."""
    types: dict[str, str] = {}
    order: list[str] = []
    for t in tables:
        for f in t.schema.fields:
            name = spark_type_name(f.dataType)
            if f.name not in types:
                order.append(f.name)
                types[f.name] = name
            else:
                types[f.name] = union_type(types[f.name], name)
    aligned = []
    for t in tables:
        present = {f.name: f for f in t.schema.fields}
        cols = []
        for c in order:
            if c in present:
                col = F.col(q(c))
                if spark_type_name(present[c].dataType) != types[c]:
                    col = col.cast(types[c])
                cols.append(col.alias(c))
            else:
                cols.append(F.lit(None).cast(types[c]).alias(c))
        aligned.append(t.select(*cols))
    return reduce(lambda a, b: a.unionByName(b), aligned)


def group_dimension(boy: DataFrame, girl: DataFrame, order_col: str = "line_no",
                    name_col: str = "name", bounds_from: tuple | None = None,
                    number: bool = True) -> DataFrame:
    """Tag each source with its ``genre``, number it from 1 (``id_group``,
    unless ``number`` is False), stack both by name and normalise the name
    into ``nom_du_groupe``."""
    parts = []
    for i, (genre, table) in enumerate(((BOY, boy), (GIRL, girl))):
        src = bounds_from[i] if bounds_from else None
        rows = dense_number(table, [order_col], "id_group", bounds_from=src) if number else table
        parts.append(rows.select(
            F.lit(genre).alias("genre"), *(["id_group"] if number else []),
            *[(normalise_key(F.col(q(c))).alias("nom_du_groupe") if c == name_col
               else F.col(q(c))) for c in table.columns]))
    return union_by_name(parts)


def match_videos_to_groups(videos: DataFrame, groups: DataFrame,
                           match_nulls: bool = True,
                           video_cols=("id_video", "vues", "likes", "ratio_engagement"),
                           group_cols=("genre", "id_group", "nom_du_groupe")) -> DataFrame:
    """Pair every video with every group whose normalised name equals its
    artist.  With ``match_nulls`` a NULL artist pairs with every NULL group
    name.  Many-to-many: a name held by two groups repeats the video.

    The group side is small next to the videos; AQE broadcasts it when its
    measured size allows and otherwise splits the hot-artist partition of a
    sort-merge join.
    """
    v = videos.select(F.col("artist").alias("__artist"), *video_cols)
    g = groups.select(*group_cols)
    cond = (v["__artist"].eqNullSafe(g["nom_du_groupe"]) if match_nulls
            else v["__artist"] == g["nom_du_groupe"])
    return v.join(g, cond, "inner").drop("__artist")


def complete_matches(matches: DataFrame) -> DataFrame:
    """Matches with views, likes and ratio all present (the fact grain)."""
    return matches.na.drop(subset=["vues", "likes", "ratio_engagement"])


def facts(videos: DataFrame, groups: DataFrame, match_nulls: bool = True) -> DataFrame:
    """The fact table: one row per complete (video, matching group) pair, with
    exactly id_video, nom_du_groupe, vues, likes, ratio_engagement, lien_video."""
    m = match_videos_to_groups(videos, groups, match_nulls,
                               video_cols=("id_video", "vues", "likes", "ratio_engagement",
                                           "lien_video"))
    return complete_matches(m).select(*FACT_COLUMNS)
