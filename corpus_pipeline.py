"""From raw documents to token ids: the stages of the corpus pipeline, in order.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables, and
returns a DataFrame that is written as Parquet and read again as the next
stage's ``docs``.  All but the last return the columns of ``docs``, whatever
these are.  An empty table stays empty, and repeated rows are treated alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.llm.bpe import round_trip_udf
from admart.llm.credentials import mask_secrets
from admart.llm.decontaminate import benchmark_matches
from admart.llm.language import UNDETERMINED, language_udf, train_language_model
from admart.llm.queries import read_table
from admart.llm.simhash import near_duplicates
from admart.sources.tables import stored

MIN_LANGUAGE_SCORE = 0.3
MIN_ITEM_WORDS = 5


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in a language that can be told, and set ``lang`` to it.

    Texts that are NULL or have no letters go, as do those whose best language
    has less than 30 % of the likelihood.  Where no document has a language to
    learn from, all stay as they are.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    found = language_udf(docs, model)(F.col("text"))
    judged = docs.select(F.struct(*docs.columns).alias("doc"), found.alias("found"))
    kept = judged.where((F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.score") >= MIN_LANGUAGE_SCORE))
    return kept.select(*((F.col("found.lang_pred") if c == "lang" else F.col("doc")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that share an id are one document and stay or go together; a row
    without an id stays.
    """
    groups = near_duplicates(docs)
    return _without(docs, groups.where(F.col("doc_id") != F.col("component_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share ten words in a row, or a whole shorter item, with the benchmark.

    Items of fewer than five words are no evidence: a common word would drop every document that has it.
    """
    items = read_table(spark, folder, "benchmark").where(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")) >= MIN_ITEM_WORDS)
    return _without(docs, benchmark_matches(docs, items).where(F.size("spans") > 0))


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep every document, with a placeholder for each secret and ``n_chars`` as it is then."""
    masked = docs.withColumn("text", mask_secrets("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_tokens, ids, decodes): token ids as packed 32-bit integers, and whether they decode to the text."""
    tokens = round_trip_udf(spark)("text").alias("found")
    return docs.select("doc_id", "text", tokens).select("doc_id", "text", "found.*").select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        "ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes"),
    )


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less those whose id is in ``rejected``, which is worked out once."""
    return docs.join(stored(rejected.select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret removal", remove_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, each written to shared storage before the next."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
