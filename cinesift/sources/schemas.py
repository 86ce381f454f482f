"""Declared schemas of the raw feeds, as delivered.

Every feed is read with a declared schema rather than an inferred one, so a
dirty file can never change a column's type.  Numbers that arrive as text
(the catalog, the rating text of the movie feeds) stay text here and are
parsed by the cleaning operators.
"""

from pyspark.sql import types as T

_L, _S, _D, _TS = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampType()


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS = {
    "movie_ratings": _schema(("line_no", _L), ("feed", _S), ("userId", _L), ("movieId", _L),
                             ("rating", _S), ("timestamp", _L)),
    "series_ratings": _schema(("line_no", _L), ("user_id", _L), ("anime_id", _L), ("rating", _L)),
    "user_tags": _schema(("userId", _L), ("movieId", _L), ("tag", _S), ("timestamp", _L)),
    "activity_events": _schema(("event_id", _L), ("ts", _TS), ("user_id", _S), ("op", _S),
                               ("movie_id", _S), ("title", _S), ("rating", _D)),
    "catalog_updates": _schema(("update_id", _L), ("movieId", _L), ("ts", _TS),
                               ("supplied", T.ArrayType(_S)), ("title", _S), ("genres", _S),
                               ("overview", _S), ("vote_average", _D), ("vote_count", _D),
                               ("popularity", _D)),
    "movie_catalog": _schema(("line_no", _L), ("id", _S), ("imdb_id", _S), ("title", _S),
                             ("original_title", _S), ("overview", _S), ("tagline", _S),
                             ("status", _S), ("original_language", _S), ("release_date", _S),
                             ("budget", _S), ("revenue", _S), ("runtime", _S), ("popularity", _S),
                             ("vote_average", _S), ("vote_count", _S), ("genres", _S),
                             ("production_companies", _S), ("adult", _S)),
    "movie_credits": _schema(("line_no", _L), ("id", _L), ("cast", _S), ("crew", _S)),
    "movie_keywords": _schema(("line_no", _L), ("id", _L), ("keywords", _S)),
    "movie_links": _schema(("movieId", _L), ("imdbId", _L), ("tmdbId", _L)),
    "movie_titles": _schema(("movieId", _L), ("title", _S), ("genres", _S)),
    "tag_scores": _schema(("movieId", _L), ("tagId", _L), ("relevance", _D)),
    "series_catalog": _schema(("anime_id", _L), ("name", _S), ("genre", _S), ("type", _S),
                              ("episodes", _S), ("rating", _D), ("members", _L)),
}

FEED_NAMES = list(RAW_SCHEMAS)

# Schema of the top-chart feed (CSV with display-formatted numbers).
CHART_SCHEMA = _schema(("Poster_Link", _S), ("Series_Title", _S), ("Released_Year", _S),
                       ("Certificate", _S), ("Runtime", _S), ("Genre", _S), ("IMDB_Rating", _S),
                       ("Overview", _S), ("Meta_score", _S), ("Director", _S), ("Star1", _S),
                       ("Star2", _S), ("Star3", _S), ("Star4", _S), ("No_of_Votes", _S),
                       ("Gross", _S))
