"""From raw documents to packed training sequences in five stages.

Each stage takes ``(spark, docs, folder)``, is written to shared storage, and is read again as the
next one's documents, so a lost executor repeats at most one stage.  All but the last return
the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelwise.llm.decontamination import remove_contaminated
from barrelwise.llm.near_duplicates import without_near_duplicates
from barrelwise.llm.packing import pack_documents
from barrelwise.llm.personal_data import mask_personal_data
from barrelwise.llm.quality import KEEP_FROM, quality_score, train_quality
from barrelwise.llm.staging import stage
from barrelwise.llm.tokens import default_tokenizer_path
from barrelwise.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality network rejects."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    network = train_quality(docs, labels)
    return docs.filter(quality_score(network, F.col("text")) >= KEEP_FROM)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the lowest id."""
    return without_near_duplicates(docs, percent=80, width=5)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark items."""
    return remove_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    hidden = mask_personal_data(docs)
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return pack_documents(docs, default_tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", hide_personal_data),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, function in STAGES:
        docs = stage(function(spark, docs, folder), name.replace(" ", "-"))
    return docs
