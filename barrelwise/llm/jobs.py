"""Training-data jobs over a folder of tables; each takes ``(spark, folder)``.

``documents`` has ``doc_id`` and ``text``, ``labels`` quality labels for some of them, ``pages`` raw
web pages, ``embeddings`` vectors and ``benchmark`` the texts of benchmark items.  Tokenizer files
lie in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barrelwise.llm.decontamination import contamination_report
from barrelwise.llm.fingerprints import fingerprint_groups
from barrelwise.llm.main_text import page_texts
from barrelwise.llm.near_duplicates import near_duplicate_groups
from barrelwise.llm.packing import pack_documents
from barrelwise.llm.personal_data import personal_data_report
from barrelwise.llm.quality import score_documents
from barrelwise.llm.secret_scan import secret_report
from barrelwise.llm.token_files import token_index
from barrelwise.llm.tokens import default_tokenizer_path
from barrelwise.llm.top_k import nearest_vectors
from barrelwise.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    return secret_report(_table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, learned from ``labels``."""
    return score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def write_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Store all documents as token-id files and list each document's place in them."""
    return token_index(_table(spark, folder, "documents"), default_tokenizer_path("byte_bpe_50k.json"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicate_groups(_table(spark, folder, "documents"), percent=80, width=4)


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return page_texts(_table(spark, folder, "pages"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and network addresses, card and phone numbers in every document."""
    return personal_data_report(_table(spark, folder, "documents"))


def search_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return nearest_vectors(_table(spark, folder, "embeddings"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents as token pieces packed into sequences of 4096 tokens."""
    return pack_documents(_table(spark, folder, "documents"), default_tokenizer_path("word_bpe_49k.json"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages repeated in documents."""
    return contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def group_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three bits."""
    return fingerprint_groups(_table(spark, folder, "documents"))
