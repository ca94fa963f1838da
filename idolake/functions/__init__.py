"""Column expressions used across the lake (all JVM-side, no Python UDFs)."""

from .dates import release_date, year_of
from .inference import infer_types, union_type
from .links import clean_video_id, link_problem, video_id
from .nulls import NULL_TOKENS, map_null_tokens, null_if_token, q
from .stats import with_statistics
from .text import normalise_key, strip_space

__all__ = [
    "NULL_TOKENS", "clean_video_id", "infer_types", "link_problem",
    "map_null_tokens", "normalise_key", "null_if_token", "q", "release_date",
    "with_statistics", "strip_space", "union_type", "video_id", "year_of",
]
