"""Corpus jobs over a folder of tables: each function takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import json
import os
import secrets
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hacienda.llm import byte_bpe, decontamination, lexical_search, license_templates, main_text, ngram_model, pseudonyms, simhash, token_files, toxicity, vector_search, whitening
from hacienda.llm.storage import new_folder, saved

RANK_FILE, WORD_TOKENIZER = "byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json"
#: Session setting with the secret that pseudonyms depend on.
KEY_SETTING = "spark.hacienda.pseudonyms.key"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's path in `folder`, or else in the folder that TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def pseudonym_key(spark: SparkSession) -> str:
    """The configured secret. Without one the session draws its own, and its pseudonyms match no other session's."""
    if spark.conf.get(KEY_SETTING, None) is None:
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth embedding by the inner product of their integer forms."""
    scaled = F.transform("embedding", lambda x: F.when(F.abs(x) < float("inf"), F.floor(x.cast("double") * 1024)).cast("double"))
    vectors = table(spark, data_dir, "embeddings").select(F.col("vec_id").cast("bigint").alias("vec_id"), scaled.alias("vector"))
    found = vector_search.nearest(vectors, vectors.where("vec_id % 100 = 0"), 10)
    return found.withColumn("score", F.col("score").cast("bigint"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-copies: fingerprints of four-word shingles that differ in at most four bits."""
    found = simhash.near_copies(table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with private values replaced by pseudonyms of the same format."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(documents, pseudonym_key(spark))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    model = ngram_model.fit(documents.where(~held_out))
    return ngram_model.log_probabilities(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and licence wording in every document."""
    return license_templates.license_labels(table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.severity(documents, toxicity.fit(documents, table(spark, data_dir, "labels"))).drop("text")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold ten or more consecutive words of a benchmark item."""
    return decontamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"), 10)


def byte_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level tokens and of the bytes they decode to."""
    return byte_bpe.token_digests(table(spark, data_dir, "documents"), byte_bpe.read_ranks(tokenizer_file(RANK_FILE)))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to files in the shared folder, and say where each document stands in them."""
    folder = token_files.new_folder(spark)
    dictionary = token_files.write_tokens(
        table(spark, data_dir, "documents"), Path(tokenizer_file(WORD_TOKENIZER)).read_text(encoding="utf-8"), 1, folder
    )
    return token_files.read_digests(spark.read.parquet(folder), dictionary)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten documents of the corpus that fit each benchmark item best, by the words that they share."""
    folder = new_folder(spark, "lists")
    lexical_search.write_index(table(spark, data_dir, "documents"), folder)
    return lexical_search.search(spark.read.parquet(folder), table(spark, data_dir, "benchmark"), 10)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, and how well whitening worked."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024) + 100_000)
    vectors = table(spark, data_dir, "embeddings").where(finite).select("vec_id", scaled.alias("vector"))
    model = whitening.fit(vectors)
    rows = saved(whitening.whiten(vectors, model, 8))
    shares = [float(v / model.trace) if model.trace else None for v in model.variances[:8]]
    explained = F.get(F.from_json(F.lit(json.dumps(shares)), "array<double>"), F.col("place"))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.totals.n).cast("bigint").alias("n"),
        F.expr("try_cast(deviation AS bigint)").alias("deviation"), "whitened", explained.alias("explained"),
        F.lit(whitening.identity_error(rows, len(shares))).cast("double").alias("identity_error"), F.col("deviation").alias("exact_deviation"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, and its length."""
    return main_text.extract(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
