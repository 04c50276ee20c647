"""Column expressions used across the operators."""

from cinelytics.functions.expressions import (
    STANDARD_GENRES,
    genre_flag_name,
    genre_tokens,
    has_genre,
    hash_bucket,
    percent,
    rating_key,
    round_half_even,
    weighted_score,
)

__all__ = [
    "STANDARD_GENRES",
    "genre_flag_name",
    "genre_tokens",
    "has_genre",
    "hash_bucket",
    "percent",
    "rating_key",
    "round_half_even",
    "weighted_score",
]
