"""Stored responses of the video statistics service.

A usable response has HTTP status 200 and a body that is a JSON object whose
'items' array starts with an element holding a 'statistics' object.  Each of
viewCount, likeCount and commentCount is then 0 when absent, or an integer
when it is a JSON integer or a string of an optional sign and digits.  Any
other present counter (such as "12.0" or "many") makes the whole response
unusable, so zero and NULL never get confused.

The body is parsed once into a VARIANT, as the first of two array elements.  The
second is a hash of the body, which no text after the object can stand in for.
The statistics object is fetched once; both are staged as their own columns so
the optimizer keeps them computed once per row instead of inlining them into
every use.  Reasons for failures are only worked out on rows that fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from .nulls import q, sql_literal

COUNTERS = (("views", "viewCount"), ("likes", "likeCount"), ("comments", "commentCount"))
_DIGITS = r"^[+-]?[0-9]+\z"
_OBJECT_START = r"^[ \t\n\r]*\{"


def with_statistics(df: DataFrame, status: str = "http_status", body: str = "body",
                    out: str = "stats") -> DataFrame:
    """Add ``out``: a struct of ``views, likes, comments`` (bigint, NULL unless
    usable), ``usable`` and ``reason`` (NULL when usable, else the first of
    'http_<status>', 'malformed_json', 'no_items', 'no_statistics',
    'bad_counter').

    Each stage is one projection written as SQL text (one call into the JVM
    per stage, whatever the number of expressions)."""
    b, code = q(body), q(status)
    digits, obj = sql_literal(_DIGITS), sql_literal(_OBJECT_START)
    staged = df.selectExpr("*", f"sha2({b}, 256) AS __end").selectExpr(
        "*", f"""try_parse_json(concat('[', {b}, ',"', __end, '"]')) AS __doc""")
    staged = staged.selectExpr(
        "*", "try_variant_get(__doc, '$[0].items[0].statistics', 'map<string,variant>') AS __st")
    staged = staged.selectExpr("*", *[f"element_at(__st, '{key}') AS __node_{name}"
                                      for name, key in COUNTERS])
    staged = staged.selectExpr("*", *[e for name, _ in COUNTERS for e in (
        f"schema_of_variant(__node_{name}) AS __kind_{name}",
        f"try_variant_get(__node_{name}, '$', 'string') AS __text_{name}")])
    staged = staged.selectExpr("*", *[
        f"CASE WHEN NOT map_contains_key(__st, '{key}') THEN CAST(0 AS BIGINT) "
        f"WHEN __kind_{name} = 'BIGINT' "
        f"OR (__kind_{name} = 'STRING' AND __text_{name} RLIKE {digits}) "
        f"THEN try_cast(__text_{name} AS BIGINT) END AS __{name}" for name, key in COUNTERS])
    staged = staged.selectExpr("*", f"""CASE
        WHEN {code} IS NULL OR {code} != 200
          THEN concat('http_', coalesce(CAST({code} AS STRING), 'null'))
        WHEN __doc IS NULL OR NOT (try_variant_get(__doc, '$[1]', 'string') <=> __end)
          OR try_variant_get(__doc, '$[2]', 'variant') IS NOT NULL OR NOT ({b} RLIKE {obj}) THEN 'malformed_json'
        WHEN __st IS NULL THEN CASE
            WHEN try_variant_get(__doc, '$[0].items', 'array<variant>') IS NULL
              OR size(try_variant_get(__doc, '$[0].items', 'array<variant>')) = 0 THEN 'no_items'
            ELSE 'no_statistics' END
        WHEN __views IS NULL OR __likes IS NULL OR __comments IS NULL THEN 'bad_counter'
        END AS __reason""")
    fields = ", ".join(f"CASE WHEN __reason IS NULL THEN __{n} END AS {n}" for n, _ in COUNTERS)
    temp = {"__end", "__doc", "__st", "__reason"} | {f"__{p}_{n}" for n, _ in COUNTERS
                                            for p in ("node", "kind", "text")} \
        | {f"__{n}" for n, _ in COUNTERS}
    keep = [q(c) for c in staged.columns if c not in temp]
    # Emit the result through a one-element explode: filters on it (such as
    # "usable") then stay above this point instead of being pushed down and
    # inlining the whole parse into the filter condition.
    return staged.selectExpr(
        *keep, f"explode(array(struct({fields}, __reason IS NULL AS usable, "
               f"__reason AS reason))) AS {q(out)}")
