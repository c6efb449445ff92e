"""Jobs over the ``documents`` and ``embeddings`` tables, one per operator.

Each takes (spark, tables_dir), applies its operator to the whole table, and reports results in a form that
can be compared between runs: texts and token ids as SHA-256 digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.llm.embeddings import near_duplicate_vectors
from flightlab.llm.language import fit_languages, predict_languages
from flightlab.llm.lines import drop_boilerplate
from flightlab.llm.mixing import plan_mix
from flightlab.llm.near_duplicates import near_duplicates
from flightlab.llm.neighbours import nearest_neighbours
from flightlab.llm.passages import remove_repeated_passages, text_identity
from flightlab.llm.resampling import rank_documents
from flightlab.llm.secrets import find_secrets
from flightlab.llm.sharding import assign_shards
from flightlab.llm.suffixes import remove_earlier_passages
from flightlab.llm.tokenizer import encode_texts, read_model
from flightlab.sources.tables import read_table


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document; a quarter of the documents, chosen by id, is held out from
    learning to measure accuracy."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", _held_out())
    model = fit_languages(docs.where("not held_out"))
    return predict_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_tokens(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count of each document with digests of its ids and of the text decoded from them, and how many bytes of the
    text the tokens cover."""
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    covered = F.when(F.size("ids") > 0, F.element_at("ends", -1) - F.element_at("starts", 1)).otherwise(0)
    return encode_texts(docs, model, decoded="decoded").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), covered.cast("long").alias("n_bytes_covered"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that its source repeats on more than 2 % of its documents."""
    return drop_boilerplate(read_table(spark, tables_dir, "documents"), "source")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document, those in 35-word passages that repeat anywhere, and a digest of the rest."""
    docs = read_table(spark, tables_dir, "documents")
    kept = remove_repeated_passages(docs).select(
        F.col("text_key").alias("key"), F.col("text_size").alias("size"), "n_words", "n_removed",
        F.sha2("kept", 256).alias("kept_sha256"))
    return docs.select("doc_id", *text_identity()).join(kept, ["key", "size"]).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, threshold=0.85)


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors to every vector whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from each document."""
    mixed = plan_mix(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of each document in 24 shards of equal row counts and source shares."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, 24).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                          F.lit(None).cast("int").alias("grown_shard"))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is 0.93 or more."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts by pattern, a digest of the pattern matches, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(of("assign", "access", "hex")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarter of the documents that importance resampling draws towards the ``benchmark`` texts, by rank, and the
    weight and score of every document."""
    docs, target = (read_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return rank_documents(docs, target).select("doc_id", "n_features", "weight", "score", "rank")


def documents_without_earlier_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document, those in 50-byte strings that an earlier document holds, and a digest of the rest."""
    found = remove_earlier_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
