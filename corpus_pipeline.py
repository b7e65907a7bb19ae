"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns them in
the same columns; the last returns the packed sequences.  Between stages the
documents are written as Parquet, so a lost executor repeats one stage at most.
What a stage finds is written before it is joined to the documents: Spark then
knows its size and leaves the texts where they are if it is small.

Documents with a null or empty text pass the first two stages and the fourth.
They count as near duplicates of each other, so that one of them is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabularis.llm.decontamination import find_leaks
from tabularis.llm.line_dedup import drop_boilerplate_lines
from tabularis.llm.packing import VOCABULARY, pack_documents
from tabularis.llm.simhash import near_duplicates
from tabularis.llm.toxicity import THRESHOLD, fit_toxicity, held_out, score_toxicity
from tabularis.operators.persist import written
from tabularis.sources import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity stays under the threshold."""
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model, score_col="toxicity").where(F.col("toxicity") < THRESHOLD).drop("toxicity")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that their source repeats on many pages."""
    return drop_boilerplate_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    groups = near_duplicates(docs)
    others = written(groups.where("id <> component").select(F.col("id").alias("doc_id")), "near-duplicate-ids")
    return docs.join(others, "doc_id", "left_anti")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, read_table(spark, folder, "benchmark"))
    return docs.join(written(leaks.select("doc_id").distinct(), "leak-ids"), "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of 1024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
