"""Video links: extracting the platform video id from a listing's URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_space

# Host markers of the video platform: long links look like
# https://vidstream.example/watch?v=ID, short links https://vids.example/ID.
LONG_MARKER = "vidstream.example"
SHORT_MARKER = "vids.example"


def video_id(url: Column, long_marker: str = LONG_MARKER,
             short_marker: str = SHORT_MARKER) -> Column:
    """The video id a link carries, by the host rules.

    Long form: the text after the last 'v=' (the whole URL when there is no
    'v=').  Short form: the text after the last '/'.  Any other host, a NULL
    URL or an empty result gives NULL.  No trimming or case folding, so
    'abc&t=5' stays as it is.
    """
    raw = (F.when(url.contains(long_marker), F.substring_index(url, "v=", -1))
           .when(url.contains(short_marker), F.substring_index(url, "/", -1)))
    return F.when(raw != "", raw)


def clean_video_id(url: Column, long_marker: str = LONG_MARKER,
                   short_marker: str = SHORT_MARKER) -> Column:
    """A stricter id for links that carry extra parameters: the ``v`` query
    parameter of a long link, or the last path segment of a short link,
    parsed as a URL after trimming outer white space.  'watch?v=abc&t=5'
    gives 'abc' and '/x?si=1' gives 'x'; a link that does not parse, or has
    no such part, gives NULL.  Use it to raise match rates; the default
    :func:`video_id` keeps the raw rule."""
    u = strip_space(url)
    host = F.try_parse_url(u, F.lit("HOST"))
    path = F.try_parse_url(u, F.lit("PATH"))
    v = F.try_parse_url(u, F.lit("QUERY"), F.lit("v"))
    last = F.regexp_extract(path, r"([^/]+)/?$", 1)
    raw = (F.when(host.contains(long_marker), v)
           .when(host.contains(short_marker), last))
    return F.when(raw != "", raw)


def link_problem(url: Column, long_marker: str = LONG_MARKER,
                 short_marker: str = SHORT_MARKER) -> Column:
    """Why a link gives no usable id, or NULL when it gives one.

    'missing' (no URL), 'unknown_host', 'empty_id' (the rule yields ''), or
    'no_v_param' (a long link without 'v=', so the whole URL would be the id).
    """
    is_long = url.contains(long_marker)
    is_short = url.contains(short_marker)
    raw = (F.when(is_long, F.substring_index(url, "v=", -1))
           .when(is_short, F.substring_index(url, "/", -1)))
    return (F.when(url.isNull(), F.lit("missing"))
            .when(~is_long & ~is_short, F.lit("unknown_host"))
            .when(raw == "", F.lit("empty_id"))
            .when(is_long & ~url.contains("v="), F.lit("no_v_param")))


def spoilt_link_id(url: Column, long_host: str = LONG_MARKER, short_host: str = SHORT_MARKER) -> Column:
    """The id that a link means, whatever text follows it.

    Outer white space is ignored and the host must be one of the two, in any
    case, or a subdomain.  A long link's id is its first query parameter ``v`` or,
    without one, the path segment after ``/embed/``; a short link's is its first
    path segment.  Other links and empty ids give NULL."""
    parts = r"(?s)^.*?://([^/?#]*)(.*)\z"
    host = F.lower(F.regexp_extract(strip_space(url), parts, 1))
    rest = F.regexp_extract(strip_space(url), parts, 2)
    on = lambda name: (host == name) | host.endswith("." + name)
    query = r"^[^?#]*\?(?:[^#]*?&)?v=([^&#]*)"
    found = (F.when(on(long_host), F.when(rest.rlike(query), F.regexp_extract(rest, query, 1))
                    .otherwise(F.regexp_extract(rest, r"^/embed/([^/?#]*)", 1)))
             .when(on(short_host), F.regexp_extract(rest, r"^/([^/?#]*)", 1)))
    return F.when(found != "", found)
