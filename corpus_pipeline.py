"""From raw documents to token ids: the stages that prepare a training corpus, in order.

Each stage takes (spark, docs, folder), works on all documents that the one before it kept, and
returns them with the columns of the documents table; the last one returns token ids.

Ids may be null or stand in several rows. The first stage therefore gives every row a key, which is
written with its result; the two stages that compare documents go by it, and the second of them drops it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plyframe.llm import bpe_transducer, language_id, simhash_tiles, source_mixing, substring_dedup
from plyframe.llm.queries import tokenizer_file
from plyframe.sources.tables import materialize

ROW_KEY = "pipeline_row_key"


def set_aside(docs: DataFrame, taken: list[str]) -> DataFrame:
    """``docs`` with the columns renamed whose names an operator takes for its own results."""
    return docs.withColumnsRenamed({c: f"given_{c}" for c in taken if c in docs.columns})


def put_back(column: str, taken: list[str]) -> Column:
    return F.col(f"given_{column}").alias(column) if column in taken else F.col(column)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter. A document that came
    without a language label gets the predicted one, which is ``und`` if no document has a label."""
    taken = ["lang_pred", "score"]
    given = set_aside(docs, taken)
    found = language_id.identify(given, language_id.train(docs), given.columns)
    return found.where((F.col("lang_pred") != language_id.UNDETERMINED) | F.col("text").rlike(r"\p{L}")).select(
        *[F.coalesce("lang", "lang_pred").alias("lang") if c == "lang" else put_back(c, taken) for c in docs.columns],
        F.monotonically_increasing_id().alias(ROW_KEY),
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id, null ids last."""
    groups = simhash_tiles.near_duplicates(docs, id_col=ROW_KEY)
    named = groups.select(F.col("doc_id").alias(ROW_KEY), "component_id").join(docs.select(ROW_KEY, "doc_id"), ROW_KEY)
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", ROW_KEY)).alias("first")
    return docs.join(named.groupBy("component_id").agg(first).select(f"first.{ROW_KEY}"), ROW_KEY, "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that stand in several places out of the texts; drop documents of which nothing is left."""
    taken = ["n_words", "n_removed"]
    given = set_aside(docs, taken)
    cut = substring_dedup.remove_repeats(given, passed=given.columns, id_col=ROW_KEY)
    return cut.where("n_removed = 0 or n_removed < n_words").select(
        *[F.length("text").cast("long").alias(c) if c == "n_chars" else put_back(c, taken) for c in docs.columns if c != ROW_KEY]
    )


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, so that large ones weigh less; all documents stay."""
    plan = source_mixing.plan_mix(docs, source_mixing.text_bytes())
    return source_mixing.mix_sources(docs, plan).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe_transducer.encode(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of a folder; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
