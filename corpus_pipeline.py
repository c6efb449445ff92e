"""Corpus preparation: from raw documents to a deduplicated, mixed and tokenizer-ready corpus.

``STAGES`` lists the stages in order.  Each takes (spark, docs, sf_dir) and returns the documents for the next
one with the columns of ``documents``; the last adds token ids.  ``run`` writes the result of each stage to the
shared folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.llm.language import UNDETERMINED, fit_languages, predict_languages
from flightlab.llm.lines import drop_boilerplate
from flightlab.llm.mixing import take_mix
from flightlab.llm.near_duplicates import drop_near_duplicates
from flightlab.llm.tokenizer import encode_texts, read_model
from flightlab.session import new_work_dir, share_package
from flightlab.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, and label the others with the predicted one."""
    share_package(spark)
    found = predict_languages(docs, fit_languages(docs)).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines that a source repeats on more than 2 % of its documents."""
    cleaned = drop_boilerplate(docs, "source")
    length = F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cleaned.withColumn("n_chars", length).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 % of its five-word shingles."""
    share_package(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin documents so that the sources share all words by their weights."""
    return take_mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text and whether they decode to it."""
    share_package(spark)
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode_texts(docs, model, places=False, decoded="decoded")
    same = F.col("decoded").eqNullSafe(F.coalesce("text", F.lit("")))
    return encoded.withColumn("decodes_to_text", same).drop("decoded")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_site_boilerplate),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder of tables."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for turn, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{turn}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{turn}")
    return docs
