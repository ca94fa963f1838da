"""Profiles, sketches and group families against plain pandas/Python
versions computed on the odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from idolake.functions.nulls import NULL_TOKENS
from idolake.operators.numbering import value_cells
from idolake.plans import queries as Q
from idolake.plans import reports

from .compare import diff

TABLES = ("boy_groups", "girl_groups", "idols", "music_videos")
INT = re.compile(r"[+-]?[0-9]+")
DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def load(root, table):
    df = pd.read_parquet(f"{root}/{table}.parquet", dtype_backend="numpy_nullable")
    df = df.astype({c: object for c in df.columns if pd.api.types.is_string_dtype(df[c])})
    df = df.replace({pd.NA: None})
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].where(~df[c].isin(NULL_TOKENS), None)
    return df


def infer(series):
    if series.dtype != object or any(isinstance(v, (int, float)) for v in series.dropna()):
        vals = series.dropna()
        ints = all(isinstance(v, int) and not isinstance(v, bool) for v in vals)
        return "bigint" if pd.api.types.is_integer_dtype(series) or (len(vals) and ints) else "double"
    vals = [v for v in series if v is not None]
    if not vals:
        return "double"
    if all(INT.fullmatch(v) and -2**63 <= int(v) < 2**63 for v in vals):
        return "bigint"
    if all(DEC.fullmatch(v) for v in vals):
        return "double"
    if all(v in ("True", "False", "true", "false", "TRUE", "FALSE") for v in vals):
        return "boolean"
    return "string"


@pytest.fixture(scope="module")
def frames(odd_root):
    return {t: load(odd_root, t) for t in TABLES}


def test_null_token_mapping(spark, odd_root):
    got = {(r.table_name, r.line_no, r.column_name): r.token
           for r in Q.null_token_mapping(spark, odd_root).collect()}
    want = {}
    for t in TABLES:
        raw = pd.read_parquet(f"{odd_root}/{t}.parquet")
        for c in raw.columns:
            if raw[c].dtype == object:
                for line, v in zip(raw["line_no"], raw[c]):
                    if v in NULL_TOKENS:
                        want[(t, int(line), c)] = v
    assert got == want


def test_duplicate_rows(spark, odd_root, frames):
    got = sorted(tuple(r) for r in Q.duplicate_rows(spark, odd_root).collect())
    want = []
    for t, df in frames.items():
        content = [c for c in df.columns if c != "line_no"]
        keyed = df.astype(object).where(df.notna(), None)
        first = {}
        surplus = []
        for row in keyed.sort_values("line_no").itertuples(index=False):
            key = tuple(getattr(row, c) for c in content)
            if key in first:
                surplus.append((t, int(row.line_no), first[key]))
            else:
                first[key] = int(row.line_no)
        want += sorted(surplus, key=lambda x: x[1])[:5]
    assert got == sorted(want)


def test_union_type_conflicts(spark, odd_root, frames):
    got = {r.column_name: (r.boy_type, r.girl_type, r.union_type)
           for r in Q.union_type_conflicts(spark, odd_root).collect()}
    assert got["members"] == (infer(frames["boy_groups"]["members"]),
                              infer(frames["girl_groups"]["members"]), "string")
    assert got["fanclub_name"][0] is None


def test_group_families_match_union_find(spark, odd_root):
    groups = Q.group_dimension(spark, odd_root).select("nom_du_groupe").toPandas()
    idols = Q.idol_dimension(spark, odd_root).select("group_name", "other_group").toPandas()
    nodes = sorted({n for n in groups.nom_du_groupe if n is not None})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for g, others in zip(idols.group_name, idols.other_group):
        if g is None or others is None:
            continue
        a = g.lower().strip()
        for o in others.split(","):
            b = o.lower().strip()
            if a in parent and b in parent and a != b:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    fam = {n: find(n) for n in nodes}
    sizes = pd.Series(list(fam.values())).value_counts().to_dict()
    got = {r.nom_du_groupe: (r.family, r.family_size)
           for r in Q.group_family_components(spark, odd_root).collect()}
    assert got == {n: (fam[n], sizes[fam[n]]) for n in nodes}


def test_popularity_factors_agree_with_pandas(spark, small_root):
    got = {(r.factor, r.level): r for r in Q.popularity_model(spark, small_root).collect()}
    facts = Q.video_group_matches(spark, small_root).toPandas()
    facts = facts.dropna(subset=["vues", "likes", "ratio_engagement"])
    facts = facts[facts.vues > 0]
    y = np.log10(facts.vues.astype(float))
    per = facts.assign(y=y).groupby("genre", dropna=False).y.agg(["count", "mean"])
    for genre, row in per.iterrows():
        r = got[("genre", genre)]
        assert r.videos == row["count"] and r.mean_log10_views == pytest.approx(row["mean"])
        assert r.effect == pytest.approx(row["mean"] - y.mean())


def test_distinct_links_per_artist(spark, odd_root):
    facts = Q.video_dimension(spark, odd_root).select("artist", "lien_video").toPandas()
    facts = facts[facts.artist.notna()]
    exact = facts.groupby("artist").lien_video.nunique()
    got = {r.artist: r.links for r in Q.approx_distinct_videos_per_artist(spark, odd_root).collect()}
    assert set(got) == set(exact.index)
    for artist, n in exact.items():
        if n < 100:
            assert got[artist] == n
        else:
            assert abs(got[artist] - n) <= 0.05 * n


def test_group_family_views_match_pandas(spark, odd_root):
    matches = Q.video_group_matches(spark, odd_root).toPandas()
    matches = matches.dropna(subset=["vues", "likes", "ratio_engagement"])
    fam = Q.group_family_components(spark, odd_root).toPandas()
    groups = Q.group_dimension(spark, odd_root).toPandas()
    groups = groups[groups.nom_du_groupe.notna()].merge(fam, on="nom_du_groupe")
    per = matches.merge(groups[["genre", "id_group", "family"]], on=["genre", "id_group"])
    want_rows = per.groupby("family").size().to_dict()
    want_views = per.groupby("family").vues.sum().to_dict()
    want_groups = groups.groupby("family").size().to_dict()
    got = {r.family: r for r in Q.group_family_views(spark, odd_root).collect()}
    assert set(got) == set(want_groups)
    for f, r in got.items():
        assert r.groups == want_groups[f]
        assert r.rows == want_rows.get(f, 0) and r.views == want_views.get(f, 0)


def test_an_outlier_leaves_quantile_cells_balanced(spark):
    counts = spark.range(20_000).selectExpr("'c' AS name", "if(id = 7, 1e300, cast(id AS double)) AS __v", "id % 5 + 1 AS __c")
    sizes = [r["count"] for r in value_cells(counts, ["name"], cells=16).groupBy("__cell").count().collect()]
    assert len(sizes) == 16 and max(sizes) < 2 * 20_000 / 16


@pytest.mark.parametrize("rows", [7, 20000])
def test_view_quantiles_merge_one_sketch_per_artist(spark, rows):
    videos = spark.range(rows).select(
        F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("artist"), (F.col("id") * 7919 % 100003).alias("vues"),
        F.lit(1).cast("bigint").alias("likes"), F.lit(0.5).alias("ratio_engagement"))
    groups = spark.createDataFrame([("boy", 1, "hot"), ("boy", 2, None), ("boy", 3, None), ("girl", 1, "hot")],
                                   "genre string, id_group bigint, nom_du_groupe string")
    got = {r.genre: r for r in reports.approx_view_quantiles_by_genre(videos, groups).collect()}
    named = [(r.artist, r.vues) for r in videos.collect()]
    of = {"girl": sorted(v for a, v in named if a), "boy": sorted(v for a, v in named for _ in range(1 if a else 2))}
    for genre, views in of.items():
        for value, p in ((got[genre].p50, 0.5), (got[genre].p90, 0.9)):
            first, last = np.searchsorted(views, value, "left"), np.searchsorted(views, value, "right")
            assert first < last, "a value of the genre"
            assert first <= p * len(views) + 0.005 * len(views) and last >= p * len(views) - 0.005 * len(views)
