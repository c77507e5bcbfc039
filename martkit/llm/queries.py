"""The corpus operators applied to whole tables: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import chat, decontamination, language_model, mixing, near_duplicates, neighbours, page_articles, quality, token_counts, token_files, warc

GRADES = 3


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_ratings(labels: DataFrame) -> DataFrame:
    """Grades of labelled documents: one point each for good prose and for harmless content."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def graded_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with their grades by a model fitted on the labelled ones; good is grade 2."""
    model = quality.fit_ordinal(docs, document_ratings(labels), GRADES)
    return quality.grade_documents(docs, model).withColumn("selected", F.col("tails")[GRADES - 2] >= 0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document and whether it is selected for training."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return graded_documents(_documents(spark, data_dir), labels).select(
        "row.doc_id", "expected_grade", F.col("tails")[0].alias("p_grade_1"), F.col("tails")[1].alias("p_grade_2"), "selected"
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets are 85 % alike."""
    found = near_duplicates.near_duplicates(_documents(spark, data_dir), shingle_words=3, percent=85)
    return found.select(found.id.alias("doc_id"), "n_shingles", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of it that they contain."""
    items = decontamination.question_and_answer(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return decontamination.find_leaks(_documents(spark, data_dir), items).select(
        "row.doc_id", "item_id", "score", "question_overlap", "answer_overlap"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mixture: every source once, small ones up to twice, in mixed order."""
    return mixing.mix_sources(_documents(spark, data_dir)).select(
        "row.doc_id", "source", "weight", "pass_no", "block", "place"
    )


def tokenizer_definition(name: str = "byte_bpe_50k.json") -> str:
    """Definition of a public tokenizer from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    counts = token_counts.count_tokens(_documents(spark, data_dir), tokenizer_definition())
    return counts.select(counts.id.alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))


def document_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's ids stand in the token files, read back from them."""
    segments = token_files.write_token_files(_documents(spark, data_dir), tokenizer_definition(), end_id=0)
    return token_files.read_token_index(segments)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all embeddings."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record, looked up by its URL in freshly written archives."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return warc.fetch_records(warc.write_archives(pages), pages)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page as plain text."""
    return page_articles.page_articles(spark.read.parquet(f"{data_dir}/pages.parquet"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of formatted conversations and of the text under their loss mask."""
    chats = chat.format_conversations(turns).withColumn("learned", chat.masked_text(F.col("formatted"), F.col("loss_spans")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return chats.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scores = language_model.score_documents(_documents(spark, data_dir), held_out)
    return scores.withColumnRenamed("id", "doc_id")
