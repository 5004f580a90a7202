"""Clean a document table for training, in five stages.

Each stage takes (spark, docs, folder of tables) and returns the documents it keeps;
the last one returns their tokens. Every stage sets the library's session settings, so its
texts reach Python in small batches also when it is called alone. :func:`run` writes every
stage's result to the shared folder and reads it back, so a lost executor never costs an
earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import contamination, near_duplicates, pieces, quality, toxicity
from tidewater.session import job, run_dir
from tidewater.sources.tables import read_table


def _keep(docs: DataFrame, score: Callable[[DataFrame], DataFrame], condition: Column) -> DataFrame:
    """Rows whose scores meet the condition. Columns other than the text go by numbers
    meanwhile, so none clashes with the scores."""
    own = {c: c if c == "text" else f"column {i}" for i, c in enumerate(docs.columns)}
    return score(docs.withColumnsRenamed(own)).filter(condition).select(*[F.col(f"`{v}`").alias(k) for k, v in own.items()])


@job
def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity limit."""
    model = toxicity.learn_from_table(spark, folder)
    return _keep(docs, lambda d: toxicity.score_toxicity(d, model), F.col("score") < toxicity.TOXIC)


@job
def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely good than poor."""
    model = quality.learn_quality(docs)
    return _keep(docs, lambda d: quality.score_quality(d, model), F.col("poor") < quality.POOR)


def _without(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``docs`` without the rows whose keys ``find`` returns as ``doc_id``. A row's key is
    a hash of its id and text, so rows that share an id or have none are told apart."""
    key = F.xxhash64("doc_id", "text")
    found = find(docs.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("a row's key")).distinct()
    return docs.withColumn("a row's key", key).join(found, "a row's key", "left_anti")


@job
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies. A row that is there twice stays once,
    whether or not it has words; rows with a NULL id are compared like others."""
    left = _without(docs, lambda d: near_duplicates.near_duplicate_groups(d).filter("not kept"))
    return left.dropDuplicates(["a row's key"]).select(*docs.columns)


@job
def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item. NULL texts hold none."""
    items = read_table(spark, folder, "benchmark")
    return _without(docs, lambda d: contamination.find_passages(d, items)).select(*docs.columns)


@job
def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, with the text that they decode to."""
    path = pieces.model_file()
    return pieces.decode_ids(pieces.encode_texts(docs, path).drop("text"), path)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("tokens", tokenize),
]


@job
def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs, target = read_table(spark, folder, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
