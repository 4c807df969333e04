"""From raw documents to tokens for training, as five stages that each work on all that the one before kept.

1. Quality rules: documents that are too short, repetitive or unlike their language go.
2. Near-duplicates: one document of each group stays.
3. Secrets: credentials are replaced by a mark.
4. Mix: each document is repeated as often as its source's share of the mix asks.
5. Tokens: byte-level BPE ids of every text.

Stages take (spark, docs, folder) and return a DataFrame; `run` writes each
result as Parquet to the shared checkpoint folder and reads it back, so a lost
executor costs at most the stage at work.

Documents without words go in the first stage, null texts included. Of repeated
rows one stays, whatever their ids; rows without an id or source are kept like
any others. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypoint.llm import bpe, divergence, mixing, secret_scan, simhash
from waypoint.sources.tables import read_input, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return divergence.judge(docs).filter("judged.kept").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.one_of_each(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, lang, source and token ids of every row of the mix."""
    return docs.select("doc_id", "lang", "source", bpe.Tokenizer(spark).encode("text").alias("tokens"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the `documents` of a folder."""
    docs = read_input(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
