"""The operators applied to whole tables in a folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyframe.llm import (
    balanced_shards,
    bpe_transducer,
    language_id,
    pseudo_likelihood,
    quality_rules,
    simhash_tiles,
    source_mixing,
    substring_dedup,
    token_counts,
    url_filters,
    vector_search,
)
from plyframe.sources.tables import materialize, read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measurements and the current policy's verdict on every document."""
    return quality_rules.apply_rules(read_table(spark, folder, "documents"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies that it belongs to."""
    return simhash_tiles.near_duplicates(read_table(spark, folder, "documents"))


def document_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text they decode to."""
    docs = read_table(spark, folder, "documents")
    return bpe_transducer.encode(docs, tokenizer_file("byte_bpe_50k.json"), decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document by a model that has not seen the held-out third."""
    docs = read_table(spark, folder, "documents")
    model = language_id.train(docs.where(~language_id.held_out()))
    return language_id.identify(docs, model).select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document's words are predicted by a network that has learned from all of them."""
    docs = read_table(spark, folder, "documents")
    return pseudo_likelihood.score(docs, pseudo_likelihood.train(docs))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards whose counts are at most one apart, equal texts together."""
    docs = read_table(spark, folder, "documents")
    content = F.coalesce("text", F.lit("")).cast("binary")
    marked = docs.select(
        "doc_id",
        (F.octet_length(content) + 16).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.sha2(content, 256).alias("text_sha256"),
    )
    marked = materialize(marked, "shards-texts")
    return balanced_shards.assign_shards(marked, F.col("text_sha256"), shards=40).join(marked, "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    return vector_search.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in the order of a mixed stream in which no source is read more than four times."""
    docs = read_table(spark, folder, "documents")
    counted = token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), passed=["doc_id", "source"])
    plan = source_mixing.plan_mix(counted, F.col("n_tokens"), repeat_limit=4)
    return source_mixing.mix_sources(docs.select("doc_id", "source"), plan)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because their passage stands elsewhere too, and a digest of the rest."""
    cut = substring_dedup.remove_repeats(read_table(spark, folder, "documents"))
    kept = F.btrim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


URL_RULES = [
    url_filters.Rule(True, "org"),
    url_filters.Rule(False, "example.org", "/es/"),
    url_filters.Rule(False, "example.org", "/en/1"),
    url_filters.Rule(True, "com", "/fr/"),
    url_filters.Rule(False, "com", "/de/"),
]
# Words that give away a site of advertising, adult content, gambling, drug sales or link spam.
BLOCKED_WORDS = ("ads", "adult", "bets", "casino", "pills", "spam")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules or else by a list of blocked domains: those in the
    table whose own label contains one of ``BLOCKED_WORDS``, set off by hyphens."""
    pages = read_table(spark, folder, "pages")
    hosts = pages.select(url_filters.host_and_path("url")[0].alias("host")).distinct()
    listed = hosts.select(F.explode(url_filters.domains("host")).alias("domain")).distinct()
    listed = listed.where(F.col("domain").rlike(rf"^([^.]*-)?({'|'.join(BLOCKED_WORDS)})(-[^.]*)?\."))
    return url_filters.judge_urls(pages, URL_RULES, listed)
