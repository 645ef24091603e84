"""Parse and encode a movie's ``|``-separated genre list."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_position,
    getbit,
    lit,
    split,
)

# Genres included in reports, in alphabetical order. Other tokens, such as screen formats, are ignored.
GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Children",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)

_SEPARATOR = r"\|"


def genre_mentions(genres: Column | str) -> Column:
    """Return an array of the tokens that exactly match a known genre, including duplicates."""
    return F.filter(split(genres, _SEPARATOR), lambda token: token.isin(*GENRES))


def distinct_genres(genres: Column | str) -> Column:
    """Return a deduplicated array of the known genres in ``genres``."""
    return array_distinct(genre_mentions(genres))


def encode_genre_bitmask(genres: Column | str) -> Column:
    """Encode genres as an integer bitmask, which is cheaper than an array in a large join."""
    known_genres = lit(list(GENRES))
    return aggregate(
        distinct_genres(genres),
        lit(0),
        lambda bitmask, genre: bitmask
        + F.pow(2, array_position(known_genres, genre) - 1).cast("int"),
    )


def has_genre(bitmask: Column | str, genre: str) -> Column:
    """Check whether a bitmask from ``encode_genre_bitmask`` includes ``genre``."""
    return getbit(bitmask, lit(GENRES.index(genre))).cast("boolean")
