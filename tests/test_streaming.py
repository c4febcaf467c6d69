"""Streaming jobs: results after stops and restarts equal the batch results."""

import tempfile

import pyarrow.parquet as pq
import pytest

from quarry.plans import movies, speeches
from quarry.streaming import jobs


class Feed:
    """A folder that receives a table's rows as several Parquet files, in row order."""

    def __init__(self, src_root, table, parts):
        self.folder = tempfile.mkdtemp(prefix="stream-src-")
        t = pq.read_table(f"{src_root}/{table}.parquet")
        step = max(1, -(-t.num_rows // parts))
        self.table = table
        self.chunks = [t.slice(i * step, step) for i in range(parts)]
        self.sent = 0

    def send(self, n=None):
        stop = len(self.chunks) if n is None else min(len(self.chunks), self.sent + n)
        for i in range(self.sent, stop):
            pq.write_table(self.chunks[i], f"{self.folder}/{self.table}-{i:03d}.parquet")
        self.sent = stop
        return self.folder


def _same(a, b):
    def key(t):
        return tuple((v is None, v if v is not None else 0) for v in t)
    assert sorted(map(tuple, a.collect()), key=key) == sorted(map(tuple, b.collect()), key=key)


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


def test_clean_ratings_restart(spark, odd):
    feed = Feed(odd, "ratings", 4)
    folder = feed.send(2)
    jobs.stream_clean_ratings(spark, folder, files_per_batch=1)
    feed.send()
    out = jobs.stream_clean_ratings(spark, folder, files_per_batch=1)
    _same(out, movies.clean_ratings(spark.read.parquet(f"{odd}/ratings.parquet")))
    # A rerun with nothing new adds nothing.
    assert jobs.stream_clean_ratings(spark, folder).count() == out.count()


def test_movie_stats_restart(spark, odd):
    feed = Feed(odd, "ratings", 3)
    folder = feed.send(1)
    jobs.stream_movie_rating_stats(spark, folder, files_per_batch=1)
    feed.send()
    out = jobs.stream_movie_rating_stats(spark, folder, files_per_batch=1)
    want = movies.movie_rating_stats(spark, odd).select("movie_id", "n_ratings", "avg_rating")
    got = {r.movie_id: (r.n_ratings, round(r.avg_rating, 9)) for r in out.collect()}
    assert got == {r.movie_id: (r.n_ratings, round(r.avg_rating, 9)) for r in want.collect()}


def test_daily_counts_match_batch(spark, odd):
    from pyspark.sql import functions as F
    feed = Feed(odd, "ratings", 3)
    folder = feed.send(2)
    jobs.stream_daily_rating_counts(spark, folder, files_per_batch=1)
    feed.send()
    out = jobs.stream_daily_rating_counts(spark, folder, files_per_batch=1)
    valid = movies.valid_ratings(spark.read.parquet(f"{odd}/ratings.parquet"))
    day = F.date_from_unix_date(F.floor(F.col("rated_at") / 86400).cast("int"))
    want = valid.groupBy(day.alias("day")).agg(F.count("*").alias("n_ratings"),
                                               F.count_distinct("user_id").alias("n_users"),
                                               F.avg("rating").alias("avg_rating"))
    got = {r.day: (r.n_ratings, r.n_users, round(r.avg_rating, 9)) for r in out.collect()}
    assert got == {r.day: (r.n_ratings, r.n_users, round(r.avg_rating, 9)) for r in want.collect()}


def test_tag_counts(spark, odd):
    import pandas as pd
    feed = Feed(odd, "movie_tags", 3)
    folder = feed.send(1)
    jobs.stream_tag_counts(spark, folder, files_per_batch=1)
    feed.send()
    out = jobs.stream_tag_counts(spark, folder, files_per_batch=1).toPandas().set_index("movie_id").sort_index()
    raw = pd.read_parquet(f"{odd}/movie_tags.parquet").dropna().drop_duplicates()
    want = raw.groupby("movie_id").agg(n_tags=("tag", "size"), n_taggers=("user_id", "nunique"),
                                       n_distinct_tags=("tag", "nunique")).sort_index()
    assert (out[["n_tags", "n_taggers", "n_distinct_tags"]].to_numpy() == want.to_numpy()).all()


def test_speech_counts(spark, odd):
    from pyspark.sql import functions as F
    folder = Feed(odd, "speeches", 2).send()
    out = jobs.stream_speech_dictionary_counts(spark, folder, files_per_batch=1)
    want = (speeches.speech_dictionary_counts(spark, odd).groupBy("country", "year")
            .agg(F.count("*").alias("n_speeches"), F.sum("trade_mentions").alias("trade_mentions")))
    _same(out, want)
