"""Clean a corpus for language model training, stage by stage.

Every stage takes (spark, documents, folder), where the folder holds the other
tables, and returns the documents that go on.  Its result is written as Parquet
and read again as the input of the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.llm.benchmark_leaks import find_benchmark_leaks
from admart.llm.common import read_table
from admart.llm.near_duplicates import near_duplicate_groups
from admart.llm.piece_tokens import encode_pieces
from admart.llm.site_lines import drop_boilerplate_lines
from admart.llm.toxicity import fit_toxicity, labelled_documents, score_toxicity
from admart.session import new_work_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose toxicity reaches the threshold of their language."""
    model = fit_toxicity(labelled_documents(spark, folder))
    return score_toxicity(docs, model).where(~F.col("is_toxic")).select(*docs.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that many documents of a source have; count characters anew."""
    return (drop_boilerplate_lines(docs)
            .withColumn("n_chars", F.when(F.col("n_dropped_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates.

    Documents without an id belong to no group and stay; rows that share an id
    stay or go together."""
    return docs.join(near_duplicate_groups(docs).where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain items of the benchmark."""
    leaks = find_benchmark_leaks(docs, read_table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def add_piece_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each document's SentencePiece ids and their number."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, model_file).withColumn("n_pieces", F.size("piece_ids"))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", clean_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_leaked),
    ("sentencepiece", add_piece_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs, work = read_table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(path := f"{work}/{number}")
        docs = spark.read.parquet(path)
    return docs
