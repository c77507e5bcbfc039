"""From raw documents to token files: the training corpus, stage by stage.

Each stage is a function of (spark, docs, data_dir) that returns the documents it
keeps, with their columns; the last returns the index of the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm.decontamination import find_leaks, question_and_answer
from martkit.llm.mixing import mix_sources
from martkit.llm.near_duplicates import near_duplicates
from martkit.llm.queries import graded_documents, tokenizer_definition
from martkit.llm.tables import stored
from martkit.llm.token_files import read_token_index, write_token_files


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier does not select.

    Texts that are NULL or hold no word go; repeated rows are judged each.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return graded_documents(docs, labels).where("selected").select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, and one of rows equal in id and text."""
    rows = near_duplicates(docs).groupBy("row_key").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
    rows = stored(rows.where("not kept or rows > 1"), "copies")
    same = F.xxhash64("doc_id", "text") == rows.row_key
    repeated = docs.join(rows.where("kept"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(rows, same, "left_anti").union(repeated)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, with all rows equal to them in id and text.

    Texts that are NULL or empty stay, and so does a row that only shares the id.
    """
    items = question_and_answer(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    leaks = find_leaks(docs, items).select(F.xxhash64("row.doc_id", "row.text").alias("row_key")).distinct()
    return docs.join(leaks, F.xxhash64("doc_id", "text") == leaks.row_key, "left_anti")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, and give every copy its place in the mixture.

    The place is the last column, under a name that the documents do not have yet. NULL
    texts are mixed like others, and documents without a source are a source of their own.
    """
    name, taken = "place", {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return mix_sources(docs).select("row.*", F.col("place").alias(name))


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files in the order of the last column, and return where every document stands in them.

    NULL texts are documents that hold only the end id; an empty table gives an empty index.
    """
    return read_token_index(write_token_files(docs, tokenizer_definition(), end_id=0, order_column=docs.columns[-1]))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_copy),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the stored result of the one before."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
