"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

``run(spark, data_dir)`` applies the stages in order to the ``documents`` table of a folder. Each stage
works on all rows that the one before kept, and its result is written to the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crewline.llm.decontamination import drop_contaminated
from crewline.llm.jobs import END_ID, WORD_TOKENS
from crewline.llm.near_duplicates import keep_one_per_group
from crewline.llm.packing import pack_documents
from crewline.llm.quality_ranking import keep_preferred, train_ranking
from crewline.llm.quality_rules import keep_good_texts, order_rules
from crewline.llm.tokens import tokenizer_file
from crewline.session import written
from crewline.sources.tables import scan_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return keep_good_texts(docs, order_rules(docs))


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the ranking model prefers.

    It learns from all labelled documents of the folder, as the rules have removed most bad examples
    from ``docs``.
    """
    model = train_ranking(scan_table(spark, data_dir, "documents"), scan_table(spark, data_dir, "labels"))
    return keep_preferred(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return keep_one_per_group(docs, distance=2, shingle_words=3)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, scan_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents, packed into sequences of up to 2048."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENS), END_ID, with_ids=True)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of all documents that pass every stage."""
    docs = scan_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
