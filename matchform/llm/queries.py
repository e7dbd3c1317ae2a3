"""Corpus jobs over a folder of tables: each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import decontamination, exact_dedup, language_id, language_model, line_dedup, mixing, near_dedup, page_text, sharding, token_counts, toxicity
from matchform.llm.common import in_fold, read_table
from matchform.session import work_folder

VOCABULARY = "byte_bpe_50k.tiktoken"


def _held_out(folds: int, fold: int = 2) -> Column:
    return in_fold("doc_id", folds, fold)


def sampled_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents a mixture with evened-out sources, languages and topics keeps, and with what probability."""
    mixed = mixing.mix(read_table(spark, folder, "documents"))
    return mixed.select("row.doc_id", "source", "language", "topic", "tokens", "probability", "kept")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document; a quarter of the documents is held out from the fit."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.where(~_held_out(4)).select("doc_id", "text").join(labels, "doc_id"))
    scores = toxicity.toxicity_scores(docs, model)
    return scores.select("doc_id", _held_out(4).alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many of its words repeat passages of the benchmark, and a digest of the items' ids."""
    hits = decontamination.benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and the one document that stays."""
    found = near_dedup.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by its text alone; a quarter of the documents is held out from the fit."""
    docs = read_table(spark, folder, "documents")
    trees = language_id.fit_languages(docs.where(~_held_out(4)))
    found = language_id.predict_languages(docs, trees)
    return found.select("doc_id", _held_out(4).alias("held_out"), "lang_pred", "score")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document under a model of the corpus; a seventh of the documents is held out from it."""
    docs = read_table(spark, folder, "documents")
    model = language_model.fit_language_model(docs.where(~_held_out(7)))
    scored = language_model.score_texts(docs, model)
    return scored.select(
        "doc_id",
        _held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def shard_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document after a uniform shuffle into shards with equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sharding.into_shards(docs).select("*", F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all documents with its text, by a new index of text digests."""
    docs = read_table(spark, folder, "documents")
    index = exact_dedup.DigestIndex(spark, work_folder(spark, "digests"))
    index.add(docs)
    found = index.answers(docs)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every line of every document.  The variable TOKENIZER_DIR names the folder of the vocabulary."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return token_counts.by_section(token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary))


def lines_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, and how many similar lines its own have."""
    found = line_dedup.repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_lines", "n_removed", "n_links", "kept_text")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without what its site repeats around it."""
    return page_text.extract_text(read_table(spark, folder, "pages"))
