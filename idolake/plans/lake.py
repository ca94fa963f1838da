"""The lake jobs: bronze -> silver -> gold, publishing and layer conversion.

A lake is a folder with ``bronze/``, ``silver/`` and ``gold/`` layers.
Typed tables are stored under the name rule ``<name>_delta`` (the CSV name
with '.csv' replaced), CSV exports as ``<name>.csv`` folders of part files,
and the all-string tables made by :func:`convert_layer` under the text
before the first dot.  Every write overwrites, so a rerun -- or a run
restarted after a stop -- ends with identical outputs; no job writes over a
path it reads.

Only status rows (one per table or object) ever reach Spark's driver.
"""

from __future__ import annotations

import traceback
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from dataclasses import dataclass
from functools import reduce
from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.formatting import decimal_comma, integer_text
from ..functions.inference import cast_to, spark_type_name
from ..functions.links import video_id
from ..functions.nulls import map_null_tokens, q
from ..operators import profiling, star
from ..operators.cleaning import LINE, content_columns, copy_groups, dedup_keep_first, surplus_copies
from ..operators.metrics import attach_metrics, latest_metrics, parse_responses
from ..session import shuffles_for, stored
from ..sources.csv import (COMMA, CORRUPT, SEMICOLON, Dialect, extra_field, header_fields, is_overlong, read_csv_checked,
                           read_csv_raw, read_csv_reporting, write_csv)
from ..sources.inventory import list_layer
from ..sources.sinks import write_table
from ..sources.tables import LISTING_TABLES

LAYERS = ("bronze", "silver", "gold")
LAYER_DIALECTS = {"bronze": COMMA, "silver": COMMA, "gold": SEMICOLON}
ENRICHED = "music_videos_enriched"
GOLD_TABLES = ("dimension_idols", "dimension_groupes", "dimension_videos", "table_faits")


@dataclass(frozen=True)
class Lake:
    root: str
    fmt: str = "parquet"

    def csv(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}.csv"

    def table(self, layer: str, name: str) -> str:
        """Typed table path (the '.csv' -> '_delta' naming rule)."""
        return f"{self.root.rstrip('/')}/{layer}/{name}_delta"

    def converted(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def profile(self, name: str, kind: str) -> str:
        return f"{self.root.rstrip('/')}/silver/_profiles/{name}/{kind}"

    def overlong(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/silver/_overlong/{name}"

    def read(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        return spark.read.format(self.fmt).load(self.table(layer, name))


STATUS_SCHEMA = ("table_name string, status string, rows_in bigint, duplicates bigint, "
                 "rows_out bigint, error string")


def run_concurrently(items, fn, parallelism: int):
    """Run independent Spark jobs from a few driver threads (Spark schedules
    concurrent jobs fairly); results keep the input order."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(fn, items))


def profile_table(df: DataFrame, name: str, lake: Lake, groups: DataFrame) -> None:
    """Write the schema, numeric and text summaries and first surplus copies;
    ``groups`` are the stored copy groups of the cleaned table."""
    for kind, profile in profiling.profile_in_one_pass(df, name).items():
        write_table(profile, lake.profile(name, kind))
    copies = surplus_copies(map_null_tokens(df), groups=groups).orderBy(LINE).limit(5)
    write_table(copies, lake.profile(name, "first_copies"))


def bronze_to_silver(spark: SparkSession, sources: dict[str, Callable[[], DataFrame]],
                     lake: Lake, profile: bool = True, parallelism: int = 4,
                     raise_errors: bool = False) -> DataFrame:
    """Clean each raw listing into silver: map null tokens, keep the first
    copy of repeated rows, write a typed table and a comma CSV, and profile.

    ``sources`` maps a table name to a function returning its raw DataFrame,
    so a missing or unreadable table fails on its own.  Each is read three times
    at most: for its copies, its profile and its surplus rows.  Returns one status
    row per table: table_name, status, rows_in, duplicates, rows_out, error.
    """
    def one(name: str):
        try:
            raw = sources[name]()
            cleaned = map_null_tokens(raw)
            # Counting the rows is a read, which a profiled table has no more left.
            with nullcontext() if profile else shuffles_for(raw):
                groups = stored(copy_groups(cleaned), "copy-groups")
            write_table(dedup_keep_first(cleaned, groups=groups), lake.table("silver", name), lake.fmt)
            write_csv(lake.read(spark, "silver", name), lake.csv("silver", name), COMMA)
            rows_out, rows_in = groups.agg(F.count("*"), F.coalesce(F.sum("__copies"), F.lit(0))).first()
            if profile:
                profile_table(raw, name, lake, groups)
            return (name, "ok", rows_in, rows_in - rows_out, rows_out, None)
        except Exception as exc:
            if raise_errors:
                raise
            message = f"{type(exc).__name__}: {exc}"
            traceback.clear_frames(exc.__traceback__)
            return (name, "failed", None, None, None, message)

    rows = run_concurrently(list(sources), one, parallelism)
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def enrich_videos(spark: SparkSession, responses: DataFrame, lake: Lake) -> DataFrame:
    """Attach the latest usable metrics to every silver video and store the
    result (typed table and comma CSV) as ``silver/music_videos_enriched``."""
    videos = lake.read(spark, "silver", "music_videos")
    enriched = attach_metrics(videos, latest_metrics(parse_responses(responses)))
    with shuffles_for(videos, responses):
        write_table(enriched, lake.table("silver", ENRICHED), lake.fmt)
    stored = lake.read(spark, "silver", ENRICHED)
    write_csv(stored, lake.csv("silver", ENRICHED), COMMA)
    return stored


def build_star(spark: SparkSession, lake: Lake) -> DataFrame:
    """Build the three dimensions and the facts from silver and store them as
    typed gold tables; returns the stored facts."""
    idols = star.idol_dimension(lake.read(spark, "silver", "idols"))
    groups = star.group_dimension(lake.read(spark, "silver", "boy_groups"),
                                  lake.read(spark, "silver", "girl_groups"))
    write_table(idols, lake.table("gold", "dimension_idols"), lake.fmt)
    write_table(groups, lake.table("gold", "dimension_groupes"), lake.fmt)
    enriched = lake.read(spark, "silver", ENRICHED)
    with shuffles_for(enriched):
        write_table(star.video_dimension(enriched), lake.table("gold", "dimension_videos"), lake.fmt)
        stored_v = lake.read(spark, "gold", "dimension_videos")
        stored_g = lake.read(spark, "gold", "dimension_groupes")
        write_table(star.facts(stored_v, stored_g), lake.table("gold", "table_faits"), lake.fmt)
    return lake.read(spark, "gold", "table_faits")


# Measures written with a decimal comma in the gold export, per table.
FORMATTED = {
    "dimension_videos": {"vues": "int", "likes": "int", "comments": "int",
                         "ratio_engagement": "ratio"},
    "table_faits": {"vues": "int", "likes": "int", "ratio_engagement": "ratio"},
}


def format_for_export(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """A copy with the listed measures as text: counts as plain digits, ratios
    with 12 decimals and a decimal comma; other columns unchanged."""
    cols = []
    for c in df.columns:
        rule = rules.get(c)
        col = F.col(q(c))
        if rule == "int":
            col = integer_text(col)
        elif rule == "ratio":
            col = decimal_comma(col)
        cols.append(col.alias(c))
    return df.select(*cols)


def publish_gold(spark: SparkSession, lake: Lake, parallelism: int = 4) -> DataFrame:
    """Write the four gold tables as ';'-separated UTF-8 CSV, measures
    formatted on a copy (the typed tables stay numeric).  Returns the facts
    as written, every column text."""
    def one(name: str):
        df = format_for_export(lake.read(spark, "gold", name), FORMATTED.get(name, {}))
        write_csv(df, lake.csv("gold", name), SEMICOLON)

    run_concurrently(GOLD_TABLES, one, parallelism)
    return read_csv_raw(spark, lake.csv("gold", "table_faits"), SEMICOLON)


def publish_dashboard(spark: SparkSession, lake: Lake, tables: dict[str, tuple[str, DataFrame]],
                      parallelism: int = 4) -> DataFrame:
    """Write each report to gold as one ';'-separated CSV file, ordered by its
    key and formatted like the gold tables.  ``tables`` maps a report's name to
    its key column and rows.  Returns the written numbers, read back: dataset,
    label (the key's text), measure and value."""
    def one(name: str) -> DataFrame:
        key, df = tables[name]
        rules = {c: {"bigint": "int", "double": "ratio"}[t] for c, t in df.dtypes
                 if c != key and t in ("bigint", "double")}
        ordered = df.repartition(1).sortWithinPartitions(key)
        path = lake.csv("gold", name)
        write_csv(format_for_export(ordered, rules), path, SEMICOLON, single_file=True)
        numbers = F.array(*[F.struct(
            F.lit(c).alias("measure"), F.translate(F.col(q(c)), ",", ".").cast("double").alias("value"))
            for c in rules])
        return read_csv_raw(spark, path, SEMICOLON).select(
            F.lit(name).alias("dataset"), F.col(q(key)).alias("label"), F.inline(numbers))

    return reduce(DataFrame.unionByName, run_concurrently(list(tables), one, parallelism))


CONVERT_SCHEMA = ("layer string, object_name string, table_name string, columns bigint, "
                  "rows bigint, status string, error string")


def _is_typed_table(spark: SparkSession, path: str, fmt: str) -> bool:
    """Whether a table with a column other than text is stored at ``path``."""
    try:
        return any(t != "string" for _, t in spark.read.format(fmt).load(path).dtypes)
    except AnalysisException:
        return False


def _convert(spark: SparkSession, path: str, columns: list[str], dialect: Dialect, target: str, fmt: str) -> int:
    """Write the records of a CSV dataset as a table of text columns and return how
    many have more fields than the header.  If any do, the table also has their whole
    raw text in ``_corrupt_record``; the records are written once more for it when the
    first ones did not show the need."""
    if not columns:
        raise ValueError(f"{path} has no header")
    if CORRUPT in columns:
        raise ValueError(f"{path} has a column {CORRUPT}, which is kept for over-long records")
    parsed, overlong, seen = read_csv_checked(spark, path, columns, dialect), is_overlong(columns, dialect), Observation()
    counted = parsed.observe(seen, F.count_if(overlong).alias("overlong"))
    early = bool(parsed.limit(1000).where(overlong).take(1))
    write_table(counted.withColumn(CORRUPT, F.when(overlong, F.col(CORRUPT))) if early else counted.drop(CORRUPT), target, fmt)
    if seen.get["overlong"] and not early:
        write_table(parsed.withColumn(CORRUPT, F.when(overlong, F.col(CORRUPT))), target, fmt)
    return seen.get["overlong"]


def convert_layer(spark: SparkSession, lake: Lake, layers=LAYERS,
                  dialects: dict[str, Dialect] | None = None, parallelism: int = 4,
                  raise_errors: bool = False) -> DataFrame:
    """Turn every CSV dataset of each layer into an all-string table in the
    same layer, named by the text before the first dot of its name.

    Returns one row per dataset.  Datasets of one layer with the same table
    name, or with the name of a typed table, are a 'collision'; those without
    a header or cut off inside a quoted field have 'failed'.  Neither writes
    anything, ``error`` says why, and the others go on, unless
    ``raise_errors`` is set.  A dataset with records longer than its header is
    'overlong': its table has their whole text in ``_corrupt_record``, and
    ``error`` their number."""
    dialects = {**LAYER_DIALECTS, **(dialects or {})}
    listed = []
    for layer in layers:
        for r in list_layer(spark, lake.root, layer).collect():
            listed.append((layer, r["object_name"], r["path"]))
    names: dict[tuple[str, str], int] = {}
    for layer, obj, _ in listed:
        key = (layer, obj.split(".", 1)[0])
        names[key] = names.get(key, 0) + 1

    def one(item):
        layer, obj, path = item
        table = obj.split(".", 1)[0]
        target = lake.converted(layer, table)
        try:
            df = read_csv_raw(spark, path, dialects[layer])
            clash = ("another object" if names[(layer, table)] > 1 else
                     "a typed table" if _is_typed_table(spark, target, lake.fmt) else None)
            if clash:
                message = f"{clash} of layer {layer} is also named {table}"
                if raise_errors:
                    raise ValueError(message)
                return (layer, obj, table, len(df.columns), df.count(), "collision", message)
            overlong = _convert(spark, path, df.columns, dialects[layer], target, lake.fmt)
            written = spark.read.format(lake.fmt).load(target)
            status, message = ("overlong", f"{overlong} records have more fields than the header; "
                               f"{CORRUPT} holds their whole text") if overlong else ("ok", None)
            return (layer, obj, table, len(written.columns), written.count(), status, message)
        except Exception as exc:
            if raise_errors:
                raise
            return (layer, obj, table, None, None, "failed", f"{type(exc).__name__}: {exc}")

    rows = run_concurrently(listed, one, parallelism)
    return spark.createDataFrame(rows, CONVERT_SCHEMA)


def read_bronze(spark: SparkSession, lake: Lake, name: str, strict: bool = False) -> DataFrame:
    """A bronze CSV file with typed columns.

    Its records with more fields than the header keep the fields that the header
    names; what else they hold is written to the lake's report of the table, a
    row each: ``line_no``, ``extra`` (the first field beyond the header) and
    ``raw`` (the whole record).  ``strict`` raises an error instead."""
    found = read_csv_reporting(spark, lake.csv("bronze", name), COMMA)
    columns = [c for c in found.columns if c not in ("overlong", CORRUPT)]
    report = found.where("overlong").select(
        F.col(LINE).cast("bigint").alias(LINE), extra_field(columns, COMMA).alias("extra"), F.col(CORRUPT).alias("raw"))
    write_table(report, lake.overlong(name))
    if strict and (n := spark.read.parquet(lake.overlong(name)).count()):
        raise ValueError(f"{n} records of {name} have more fields than the header")
    return found.select(*map(q, columns))


def overlong_records(spark: SparkSession, lake: Lake) -> DataFrame:
    """The over-long bronze records of the last refresh, with the gold row made
    from each or, where it repeats an earlier record, from the kept copy.

    Returns table_name, line_no, extra and gold_id."""
    dimensions = {"boy_groups": ("dimension_groupes", "id_group", "genre", star.BOY),
                  "girl_groups": ("dimension_groupes", "id_group", "genre", star.GIRL),
                  "idols": ("dimension_idols", "id_idol", None, None),
                  "music_videos": ("dimension_videos", "id_video", None, None)}

    def one(name: str) -> DataFrame:
        dataset, number, column, value = dimensions[name]
        silver = lake.read(spark, "silver", name)
        rows = spark.read.parquet(lake.overlong(name)).select(
            F.struct(LINE, "extra").alias("__report"), header_fields(F.col("raw"), silver.columns, COMMA).alias("__fields"))
        rows = cast_to(map_null_tokens(rows.select("__report", "__fields.*")),
                       [(f.name, spark_type_name(f.dataType)) for f in silver.schema])
        # Silver holds each content once: the record's own row or the copy kept in its place.
        same = reduce(lambda a, b: a & b, [rows[q(c)].eqNullSafe(silver[q(c)]) for c in content_columns(silver)])
        gold = lake.read(spark, "gold", dataset)
        gold = (gold.where(F.col(column) == value) if column else gold).select(
            F.col(LINE).alias("kept"), F.col(number).cast("bigint").alias("gold_id"))
        return (rows.join(silver, same, "left").select("__report.*", silver[LINE].alias("kept")).join(gold, "kept", "left")
                .select(F.lit(name).alias("table_name"), LINE, "extra", "gold_id"))

    return reduce(DataFrame.unionByName, map(one, LISTING_TABLES))


def lake_refresh(spark: SparkSession, lake: Lake, responses: DataFrame,
                 sources: dict[str, Callable[[], DataFrame]] | None = None, strict: bool = False) -> DataFrame:
    """Run the whole lake in order -- clean, enrich, build the star, publish,
    convert layers -- each step reading what the previous one wrote.

    ``sources`` default to the bronze CSV files (see :func:`read_bronze`, which
    also explains ``strict``).  Returns the row count of each gold dataset."""
    if sources is None:
        sources = {t: (lambda t=t: read_bronze(spark, lake, t, strict)) for t in LISTING_TABLES}
    status = bronze_to_silver(spark, sources, lake, raise_errors=True)
    status.collect()
    enrich_videos(spark, responses, lake)
    build_star(spark, lake)
    publish_gold(spark, lake)
    convert_layer(spark, lake).collect()
    rows = [(name, lake.read(spark, "gold", name).count()) for name in GOLD_TABLES]
    return spark.createDataFrame(rows, "dataset string, rows bigint")


def merge_metrics(spark: SparkSession, stored: DataFrame, new_responses: DataFrame) -> DataFrame:
    """Merge newly landed responses into an enriched table keyed by video id.

    ``stored`` carries the metric version of each row (``video_id``,
    ``metrics_fetched_at``, ``metrics_landed_at``).  A row takes the new
    metrics only when the newest usable new response for its id is later
    by (fetched_at, landed_at, views) than the one in place, so a late
    response fetched earlier changes nothing and re-merging a batch is a
    no-op.  The new batch is reduced to one row per id before the join.
    """
    new = latest_metrics(parse_responses(new_responses), keep_version=True).select(
        F.col("video_id").alias("__id"), F.col("fetched_at").alias("__f"),
        F.col("landed_at").alias("__l"), F.col("views").alias("__v"),
        F.col("likes").alias("__lk"), F.col("comments").alias("__c"))
    j = stored.join(new, stored["video_id"] == new["__id"], "left")
    old_key = F.struct(F.col("metrics_fetched_at"), F.col("metrics_landed_at"), F.col("views"))
    new_key = F.struct(F.col("__f"), F.col("__l"), F.col("__v"))
    take = F.col("__id").isNotNull() & (F.col("metrics_fetched_at").isNull() | (new_key > old_key))
    out = []
    for c in stored.columns:
        src = {"views": "__v", "likes": "__lk", "comments": "__c",
               "metrics_fetched_at": "__f", "metrics_landed_at": "__l"}.get(c)
        out.append(F.when(take, F.col(src)).otherwise(F.col(q(c))).alias(c) if src
                   else F.col(q(c)))
    return j.select(*out)


BUCKET, BUCKETS = "bucket", 64


def enriched_with_version(videos: DataFrame, responses: DataFrame) -> DataFrame:
    """Enriched videos plus the id and metric version that
    :func:`merge_metrics` compares (one left join, as in enrichment)."""
    latest = latest_metrics(parse_responses(responses), keep_version=True).select(
        "video_id", "views", "likes", "comments",
        F.col("fetched_at").alias("metrics_fetched_at"),
        F.col("landed_at").alias("metrics_landed_at"))
    keyed = videos.withColumn("video_id", video_id(F.col("video_url")))
    return keyed.join(latest, "video_id", "left").select(
        *[F.col(q(c)) for c in videos.columns], "views", "likes", "comments", "video_id",
        "metrics_fetched_at", "metrics_landed_at")


def write_bucketed(enriched: DataFrame, path: str) -> None:
    """Store a table of :func:`enriched_with_version` in folders by the hash of its
    video ids, for :func:`upsert_metrics`."""
    # The join by video id has dealt the rows to tasks by this hash, so each task holds
    # few buckets and no further shuffle is needed.
    bucketed = enriched.withColumn(BUCKET, F.pmod(F.hash("video_id"), F.lit(BUCKETS)).cast("int"))
    write_table(bucketed, path, partition_by=[BUCKET])


def upsert_metrics(spark: SparkSession, path: str, new_responses: DataFrame) -> None:
    """Merge new responses into a table of :func:`write_bucketed`.  Only the
    buckets that hold a video with newer metrics are rewritten; the merged rows
    are stored aside first, so a stopped run can be repeated."""
    table = spark.read.parquet(path)
    latest = latest_metrics(parse_responses(new_responses), keep_version=True)
    newer = table.join(latest.select("video_id", F.struct("fetched_at", "landed_at", "views").alias("__new")),
                       "video_id").where(
        "metrics_fetched_at is null or __new > struct(metrics_fetched_at, metrics_landed_at, views)")
    # At most one number per bucket.
    touched = [r[BUCKET] for r in newer.select(BUCKET).distinct().collect()]
    if touched:
        merged = stored(merge_metrics(spark, table.where(F.col(BUCKET).isin(touched)), new_responses), "upsert")
        (merged.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path))
