"""Summary tables of the track catalog: by year, by artist and by genre."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Features averaged in a profile.
MEANS = ("acousticness", "danceability", "duration_ms", "energy", "instrumentalness", "liveness", "loudness",
         "speechiness", "tempo", "valence", "popularity")

#: A name in single or double quotes; inside, a backslash stands before a quote of the same kind.
_QUOTED = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+\""""


def quoted_names(text: Column) -> Column:
    """The distinct names of a list written as text, like ``['A', "B's"]``; none for NULL
    or an empty list."""
    found = F.regexp_extract_all(text, F.lit(_QUOTED), F.lit(0))
    names = F.transform(found, lambda q: F.regexp_replace(F.substr(q, F.lit(2), F.length(q) - 2), r"\\(.)", "$1"))
    return F.coalesce(F.array_distinct(names), F.array().cast("array<string>"))


def catalog_profiles(tracks: DataFrame, artist_genres: DataFrame) -> DataFrame:
    """One row for each year, artist and genre that has a track: ``profile`` ('year',
    'artist' or 'genre'), ``name``, ``count`` (its tracks), ``mode`` and ``key`` (most
    frequent value, the smallest of equals) and the mean of every other feature.

    A track counts once for its year, for each distinct artist in ``artists`` and for each
    distinct genre of these together (``artist_genres``: ``artists``, one name, and
    ``genres``). Names compare exactly. Genres are looked up once for each distinct list
    of artists, and groups are summed up before they are shuffled, so a genre that most
    tracks share stays a row for each task.
    """
    lists = tracks.select("artists").distinct().withColumn("names", quoted_names(F.col("artists")))
    of_artist = artist_genres.select(F.col("artists").alias("artist"), F.explode(quoted_names(F.col("genres"))).alias("genre"))
    genres = (lists.select("artists", F.explode("names").alias("artist")).join(of_artist, "artist")
              .groupBy("artists").agg(F.collect_set("genre").alias("genres")))
    named = tracks.join(genres, "artists", "left")

    def groups(profile: str, names: Column) -> Column:
        return F.transform(names, lambda n: F.struct(F.lit(profile).alias("profile"), n.alias("name")))

    every = F.concat(groups("year", F.array(F.col("year").cast("string"))), groups("artist", quoted_names(F.col("artists"))),
                     groups("genre", F.coalesce("genres", F.array().cast("array<string>"))))
    return (named.select(F.explode(every).alias("of"), "mode", "key", *MEANS).groupBy("of.profile", "of.name")
            .agg(F.count("*").alias("count"), F.mode("mode", True).alias("mode"), F.mode("key", True).alias("key"),
                 *[F.avg(c).alias(c) for c in MEANS]))
