"""Column expressions: scores, percentages, genre tests and hash buckets.

All of them are built from ``pyspark.sql.functions`` so that they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard genre names of the catalogue, in the column order of the
# genre flag table.
STANDARD_GENRES = (
    "Action", "Adventure", "Animation", "Children", "Comedy", "Crime",
    "Documentary", "Drama", "Fantasy", "Film-Noir", "Horror", "IMAX", "Music",
    "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weighted_score(n: str | Column, mean: str | Column, m: int | Column,
                   prior: str | Column) -> Column:
    """Mean rating shrunk towards the prior: ``n/(n+m)*mean + m/(n+m)*prior``.

    ``n`` is the number of ratings, ``m`` the minimum-support threshold and
    ``prior`` the global mean.  A film with few ratings stays close to the
    prior; one with many moves towards its own mean.
    """
    n, mean, prior = _col(n), _col(mean), _col(prior)
    m = m if isinstance(m, Column) else F.lit(m)
    total = n + m
    return (n / total) * mean + (m / total) * prior


def round_half_even(x: str | Column) -> Column:
    """Nearest whole number as a double, halves to even (2.5 -> 2.0)."""
    return F.rint(_col(x))


def percent(part: str | Column, whole: str | Column) -> Column:
    """``part*100/whole`` rounded to one decimal with halves to even.

    The rounding scales by ten and rounds to the nearest whole number, so
    12.25 becomes 12.2 and 12.35 follows the binary value of 123.5.
    """
    share = _col(part) * 100.0 / _col(whole)
    return F.rint(share * 10.0) / 10.0


def genre_tokens(genres: str | Column) -> Column:
    """Non-empty elements of a pipe-separated genre list, text unchanged.

    Null genres give null, which ``explode`` treats as no elements.
    """
    return F.array_remove(F.split(_col(genres), r"\|", -1), "")


def has_genre(genres: str | Column, genre: str, match: str = "substring") -> Column:
    """True when the film's genre text lists ``genre``; never null.

    ``match='substring'`` is a case-sensitive substring test, so 'Music'
    also matches 'Musical'.  ``match='token'`` requires an element of the
    pipe-separated list to equal ``genre`` exactly.
    """
    g = _col(genres)
    if match == "substring":
        test = g.contains(F.lit(genre))
    elif match == "token":
        test = F.array_contains(F.split(g, r"\|", -1), F.lit(genre))
    else:
        raise ValueError(f"match must be 'substring' or 'token', not {match!r}")
    return F.coalesce(test, F.lit(False))


def genre_flag_name(genre: str) -> str:
    """Column name of a genre flag: 'Film-Noir' -> 'g_film_noir'."""
    return "g_" + genre.lower().replace("-", "_")


def rating_key(user: str | Column = "user_id", item: str | Column = "movie_id",
               rated_at: str | Column = "rated_at") -> Column:
    """Text key of a rating row: user id, film id and whole Unix seconds."""
    return F.concat_ws(":", _col(user).cast("string"), _col(item).cast("string"),
                       F.unix_seconds(_col(rated_at)).cast("string"))


def hash_bucket(key: str | Column, seed: int, buckets: int = 100) -> Column:
    """Bucket in ``0..buckets-1`` from the MD5 of ``'<seed>:' || key``.

    The first eight hexadecimal digits of the lower-case digest are read as
    an unsigned integer.  The result depends only on the key, so it is the
    same under any partitioning and in any engine that has MD5.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key)))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return h % F.lit(buckets)
