"""A training corpus from raw documents: filter, deduplicate, decontaminate, pseudonymise, tokenize.

Every stage reads what the one before it has written, so a stage that fails or loses executors starts again from there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hacienda.llm import byte_bpe, decontamination, jobs, pseudonyms, simhash, toxicity
from hacienda.llm.storage import saved, shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose predicted severity grade is 0."""
    model = toxicity.fit(docs, jobs.table(spark, sf_dir, "labels"))
    return toxicity.severity(docs, model).where("NOT toxic").select(docs.columns)


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The rows with `row_key`, which tells every row from all others, those with the same id or none too.

    It is the row's place in its file, so it is the same each time that the files are read. Other rows are saved first.
    Keys are in the order of the ids, with missing ones last.
    """
    key = lambda file, row: F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", file.alias("file"), row.alias("row")).alias("row_key")
    try:
        return docs.select("*", key(F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")))
    except AnalysisException:
        return saved(docs.select("*", key(F.lit(0).cast("bigint"), F.monotonically_increasing_id())))


def rows_of(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """The rows of `docs` whose `row_key` is (left_semi) or is not (left_anti) a `doc_id` of `keys`."""
    places = keys.select("doc_id.file", "doc_id.row")
    same = (docs["row_key.file"] == places["file"]) & (docs["row_key.row"] == places["row"])
    return docs.join(places, same, how).drop("row_key")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-copies: the one with the smallest id."""
    keyed = with_row_keys(docs)
    found = simhash.near_copies(keyed.select(F.col("row_key").alias("doc_id"), "text"), shingle_words=4, max_distance=4)
    return rows_of(keyed, found.where("doc_id = component_id"), "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rows that share no passage with a benchmark item."""
    keyed = with_row_keys(docs)
    found = decontamination.contamination(keyed.select(F.col("row_key").alias("doc_id"), "text"), jobs.table(spark, sf_dir, "benchmark"), 10)
    return rows_of(keyed, found.where("contaminated"), "left_anti")


def replace_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with pseudonyms for private values."""
    replaced = pseudonyms.pseudonymise(docs, jobs.pseudonym_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its very bytes."""
    ranks = byte_bpe.read_ranks(jobs.tokenizer_file(jobs.RANK_FILE))
    return byte_bpe.encode_and_verify(docs, ranks)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("pseudonyms", replace_private),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`; each result is written to the shared checkpoint folder."""
    docs = jobs.table(spark, sf_dir, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
