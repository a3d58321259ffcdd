"""Corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import chat, decontamination, language, near_copies, ngram_model, packing, personal_data, pieces, repeats, sharding, spellings, turn_repair, vectors
from clickloom.sources.tables import read_table


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_overlaps(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = decontamination.hit_words()
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def chat_texts(conversations: DataFrame) -> DataFrame:
    """Format conversations and report what a reader gets back from the output."""
    read = chat.parse_conversations(chat.format_conversations(conversations))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    known = language.learn_dictionaries(docs.where("not held_out"))
    return language.identify_language(docs.select("doc_id", "text", "held_out"), known).select("doc_id", "held_out", "lang_pred", "score", "lang_rejected")


SHARDS = 40


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spread all documents over 40 shards by document id, and show where they go with one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    return sharding.assign_shards(docs, "doc_id", [1.0] * SHARDS).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
    model = ngram_model.train(docs.where("not held_out"))
    scored = ngram_model.score(docs, model)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of four words."""
    return near_copies.group_near_copies(read_table(spark, tables_dir, "documents"), width=4, percent=85)


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings that are nearly the same."""
    return vectors.link_vectors(read_table(spark, tables_dir, "embeddings"))


def _digest(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and where each span lies."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train_classifier(docs))
    of = lambda kind: F.size(F.filter("pii_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("pii_spans", lambda s: s["kind"] != "secret")
    return found.select("doc_id", *map(of, personal_data.KINDS), F.sha2(_digest(base), 256).alias("base_sha256"), _digest("pii_spans").alias("spans"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into pieces, decode it again and report both, with the scores of the best segmentations."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scores = F.concat(F.array("piece_score"), F.transform("nbest", lambda b: b["score"]))
    back = pieces.decode(pieces.encode(docs).select("doc_id", "text", "pieces", "piece_score", scores.alias("scores")))
    return back.select(
        "doc_id", F.size(F.coalesce("pieces", F.array())).cast("long").alias("n_pieces"), F.sha2(F.array_join("pieces", ","), 256).alias("pieces_sha256"),
        "piece_score", F.get("scores", F.lit(1)).alias("second_score"), "scores",
        F.col("text").eqNullSafe(F.col("decoded")).alias("restored"),
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without passages of 400 bytes that occur twice."""
    left = repeats.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def conversation_repairs(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults of every conversation in ``ids`` and the edits that repair it; one without turns needs none."""
    found = turn_repair.repair_conversations(turns)
    numbers = [c for c in found.columns if c not in ("conv_id", "audit", "turns")]
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    told = found.select(F.col("conv_id").alias("found_id"), *numbers, "audit", said.alias("said"))
    every = ids.select("conv_id").distinct().join(told, F.col("conv_id").eqNullSafe(F.col("found_id")), "left")
    return every.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers], F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce("said", F.lit("")), 256).alias("repaired_sha256"),
    )


def document_spellings(docs: DataFrame) -> DataFrame:
    """Spelling variants among all longer words of the documents, each with its usual form."""
    return spellings.group_spellings(spellings.count_words(docs))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as tokens in as few sequences of 1024 as the search finds."""
    pieces = packing.cut_documents(read_table(spark, tables_dir, "documents"))
    return packing.pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
