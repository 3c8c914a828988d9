"""The operators over a folder of tables, ``{folder}/{name}.parquet``.

Every query reads its whole tables and returns digests or numbers that can be
compared from run to run.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    block_repeats,
    box_search,
    byte_pairs,
    chat_format,
    chat_repair,
    filter_audit,
    near_copies,
    page_text,
    personal_data,
    repeats,
    source_mix,
    toxicity,
    vantage_search,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(key: str = "doc_id") -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids, and digest both."""
    path = tokenizer_path()
    encoded = byte_pairs.encode_texts(table(spark, folder, "documents"), path)
    decoded = byte_pairs.decode_ids(encoded, path)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length."""
    return page_text.extract_text(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document, with a digest of the spans of fixed patterns."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    counts = [f"n_{kind}" for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("fixed", 256).alias("base_sha256"), "spans")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of the sources takes of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "source")
    return source_mix.mix_sources(docs).select("doc_id", *(f"mix.{c}" for c in ("size", "source_size", "target", "taken")))


def is_query(key: str = "vec_id") -> Column:
    return F.col(key) % 50 == 0


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors by cosine for every fiftieth vector."""
    return vantage_search.nearest_by_cosine(table(spark, folder, "embeddings"), is_query()).withColumnRenamed("id", "vec_id")


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products with other vectors for every fiftieth vector."""
    return box_search.largest_products(table(spark, folder, "embeddings"), is_query()).withColumnRenamed("id", "vec_id")


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest turns and loss text."""
    back = chat_format.read_chats(chat_format.format_chats(chat_format.gather_turns(conversations)))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        chat_format.turns_digest(F.col("turns")).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out quarter."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.learn_toxicity(docs, table(spark, folder, "labels"), ~held_out())
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents by the Jaccard similarity of their shingles."""
    found = near_copies.group_near_copies(table(spark, folder, "documents"))
    return found.withColumnRenamed("component", "component_id")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the long strings that occur again."""
    found = repeats.remove_repeats(table(spark, folder, "documents"))
    # Cutting bytes may cut a character; its rest shows as a replacement character.
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text.alias("text"))


def without_known_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that an earlier one has."""
    found = block_repeats.remove_known_passages(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"), F.col("kept").alias("text"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from every language of the documents, in all orders."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns of all ``conversations`` (conv_id)."""
    reports, repaired = chat_repair.repair_conversations(turns)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    pieces = repaired.select("conv_id", F.struct("span", F.concat_ws("\n", lines).alias("text")).alias("piece"))
    texts = pieces.groupBy("conv_id").agg(F.concat_ws("\n", F.sort_array(F.collect_list("piece"))["text"]).alias("repaired"))
    found = conversations.select("conv_id").distinct().join(reports, "conv_id", "left").join(texts, "conv_id", "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in chat_repair.REPORT]
    return found.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256"))
