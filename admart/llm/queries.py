"""The corpus operators applied to a folder of tables, one function per result."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.llm.bpe import round_trip_udf
from admart.llm.credentials import BASE_KINDS, find_secrets, of_kind
from admart.llm.decontaminate import benchmark_matches, words_hit
from admart.llm.divergence import source_divergences
from admart.llm.language import language_udf, train_language_model
from admart.llm.nearest import highest_products
from admart.llm.quality_rules import passes, quality_measures
from admart.llm.simhash import near_duplicates
from admart.llm.toxicity import train_chain
from admart.llm.url_templates import UrlRule, judge_urls, poor_page
from admart.llm.vector_codes import compress_vectors

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest id of its near-duplicate group."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of BPE tokens, with digests of its token ids and of the text decoded from them."""
    tokens = round_trip_udf(spark)("text").alias("found")
    encoded = read_table(spark, folder, "documents").select("doc_id", tokens).select("doc_id", "found.*")
    return encoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words and benchmark items that it shares verbatim, ten words or more at a time."""
    found = benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        words_hit().alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures, whether it is too short or repetitive, and whether all rules keep it."""
    measured = quality_measures(read_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & passes())
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *(c for c in judged.columns if c not in first))


def held_out_documents() -> Column:
    """Whether a document is kept from language training: a quarter of them, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, learnt from the documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    predict = language_udf(docs, train_language_model(docs.where(~held_out_documents())))
    return docs.select("doc_id", held_out_documents().alias("held_out"), predict("text").alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the secrets found in it: counts of known formats, their digest, and all spans."""
    spans = read_table(spark, folder, "documents").select("doc_id", find_secrets("text").alias("found"))
    return spans.select(
        "doc_id",
        *(F.size(of_kind("found", kind)).cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(F.array_join(of_kind("found", *BASE_KINDS), ","), 256).alias("base_sha256"),
        F.array_join("found", ",").alias("spans"),
    )


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page with the rule that fits its URL, if any, and whether to allow or block it."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES, poor_page(F.col("html")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probabilities of low quality and, with that known, of toxicity, and whether it is toxic."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return train_chain(docs, labels, ["low_quality", "toxic"]).predict(docs).drop("low_quality")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words differ from those of its language's other sources, and the words that it overuses."""
    return source_divergences(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth id."""
    vectors = read_table(spark, folder, "embeddings")
    return highest_products(vectors.where("vec_id % 50 = 0"), vectors)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code in hexadecimal with its error, its label's error, and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, folder, "embeddings"), keep=("label",))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
