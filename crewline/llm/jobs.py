"""Ready-made jobs for training data: each takes a session and a folder of Parquet tables.

The folder holds ``documents``, ``pages``, ``benchmark``, ``labels`` and ``conversations`` as
``<name>.parquet``. Vocabulary files come from the folder in the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crewline.llm.chats import format_chats
from crewline.llm.decontamination import find_contamination
from crewline.llm.fill_in_middle import fill_in_middle
from crewline.llm.near_duplicates import near_duplicate_groups
from crewline.llm.packing import pack_documents
from crewline.llm.quality_ranking import score_texts, train_ranking
from crewline.llm.quality_rules import judge_texts, order_rules
from crewline.llm.repeated_passages import remove_repeated_passages
from crewline.llm.token_counts import count_tokens
from crewline.llm.token_files import checksums, read_token_files, write_token_files
from crewline.llm.tokens import tokenizer_file
from crewline.llm.unwanted_hosts import example_urls, names_unwanted_trade
from crewline.llm.url_filter import UrlRule, judge_urls, train_url_model, url_host
from crewline.llm.warc import read_archives, write_archives
from crewline.session import fresh_dir
from crewline.sources.tables import scan_table

WORD_TOKENS, END_ID = "word_bpe_49k.json", 1
PIECE_TOKENS = "piece_bpe_32k.model"
URL_RULES = (UrlRule("block", "net", "/"), UrlRule("allow", "example.net", "/en/"), UrlRule("block", "example.com", "/de/"),
             UrlRule("allow", "org", "/fr/"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged conversation that no longer log repeats, rendered for training."""
    return format_chats(scan_table(spark, data_dir, "conversations"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of up to 2048 tokens."""
    return pack_documents(scan_table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENS), END_ID)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and number of tokens of every document, and whether it exceeds 4096 tokens."""
    return count_tokens(scan_table(spark, data_dir, "documents"), tokenizer_file(PIECE_TOKENS))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents as ORC, and returns each one's place and checksum as read back."""
    path = fresh_dir(spark, "token-files")
    write_token_files(scan_table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENS), END_ID, path)
    return checksums(read_token_files(spark, path))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives that hold equal payloads once, and returns the records as read back."""
    path = fresh_dir(spark, "archives")
    write_archives(scan_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path, payloads=False).drop("url")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for the url of every page, by fixed rules or else by how the url is built.

    The model learns from the pages, where hosts that name an unwanted trade are the bad ones, and from examples
    built by rule.
    """
    pages = scan_table(spark, data_dir, "pages")
    labelled = pages.select("url", names_unwanted_trade(url_host("url")).alias("bad"))
    return judge_urls(pages, train_url_model(labelled.union(example_urls(spark))), URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over every document, and whether it passes the quality rules."""
    documents = scan_table(spark, data_dir, "documents")
    return judge_texts(documents, order_rules(documents), ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    found = find_contamination(scan_table(spark, data_dir, "documents"), scan_table(spark, data_dir, "benchmark"))
    lengths = F.transform("hit_stretches", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    n_hit = F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b)
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document. A third of the documents is held out from training, by a checksum of the id."""
    documents = scan_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_ranking(documents, scan_table(spark, data_dir, "labels").where(~held_out))
    return score_texts(documents, model, ["doc_id", held_out.alias("held_out")])


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(scan_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is cut for filling in its middle, with checksums of the training text and of the text restored from it."""
    cut = fill_in_middle(scan_table(spark, data_dir, "documents"), with_text=False)
    return cut.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.col("sha256").alias("output_sha256"),
                      "restored_sha256")


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document an earlier one already has in the same passage, and a checksum of the others."""
    kept = remove_repeated_passages(scan_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
