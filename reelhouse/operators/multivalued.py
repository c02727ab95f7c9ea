"""Operators over multi-valued text fields (pipe-delimited genres)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.text import GENRE_DELIMITER, split_values


def explode_values(df: DataFrame, column: str, alias: str, delimiter: str = GENRE_DELIMITER) -> DataFrame:
    """One row per token of ``column``, keeping the other columns.

    Tokens are kept exactly: case, spaces, empty and repeated tokens all count. NULL
    text gives no row.
    """
    return df.withColumn(alias, F.explode(split_values(column, delimiter)))


def genre_tokens(movies: DataFrame, keep: list[str], genres: str = "genres", alias: str = "genre") -> DataFrame:
    """(kept columns, genre) for every genre token of every movie row."""
    return explode_values(movies.select(*keep, genres), genres, alias).drop(genres)


def distinct_genre_pairs(movies: DataFrame, movie_id: str = "movie_id", genres: str = "genres") -> DataFrame:
    """Distinct (movie_id, genre) pairs over all rows with a non-NULL movie id.

    A rating counts once for each distinct genre its movie carries, whatever the number
    of catalogue rows or repeated tokens behind it.
    """
    return (
        genre_tokens(movies.where(F.col(movie_id).isNotNull()), [movie_id], genres)
        .distinct()
    )


def token_pairs(df: DataFrame, column: str, delimiter: str = GENRE_DELIMITER) -> DataFrame:
    """(genre_a, genre_b) for every unordered pair of distinct tokens within one row.

    Pairs are formed inside a row's own short token list, ordered in code-point order.
    """
    tokens = F.array_distinct(split_values(column, delimiter))
    pairs = F.filter(
        F.flatten(F.transform(tokens, lambda a: F.transform(tokens, lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b"))))),
        lambda p: p["genre_a"] < p["genre_b"],
    )
    return df.select(F.explode(pairs).alias("p")).select("p.genre_a", "p.genre_b")
