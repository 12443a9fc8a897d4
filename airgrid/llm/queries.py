"""The operators applied to a folder of tables, one function per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airgrid.llm import decontamination, language, licenses, packing, personal, sharding, shingle_join, simhash
from airgrid.sources.tables import read_table


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of those it shares most five-word shingles with."""
    return shingle_join.similar_documents(read_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in training sequences."""
    return packing.pack(read_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names."""
    return licenses.scan_documents(read_table(spark, folder, "documents"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its shard and its place there."""
    return sharding.shard_documents(read_table(spark, folder, "documents"))


def held_out() -> Column:
    """One document in four, chosen by its id, that language models don't learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three in four."""
    docs = read_table(spark, folder, "documents")
    models = language.fit(docs.where(~held_out()))
    return language.predict(docs, models).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document has personal data."""
    return personal.span_report(personal.find_personal_data(read_table(spark, folder, "documents")))
