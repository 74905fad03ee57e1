"""The operators applied to a folder of tables, one function each.

Every function takes ``(spark, tables_dir)``, reads whole tables stored there as
``<name>.parquet`` and returns a narrow result with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rateseries.llm import (
    decontaminate,
    divergence,
    fingerprints,
    language,
    layout,
    lexical,
    nearest,
    packing,
    repeats,
    similar,
    urls,
    warc,
)
from rateseries.session import new_run_dir

#: Which addresses a crawl keeps.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def digest(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes in lower-case hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those that repeat windows of benchmark items, and the items."""
    items = table(spark, tables_dir, "benchmark")
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = documents.select("doc_id", decontaminate.contamination(F.col("text"), items).alias("hits"))
    n_hit = decontaminate.hit_words(F.col("hits"))
    return found.select(
        "doc_id",
        F.col("hits.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        digest(F.array_join("hits.items", ",")).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents packed into training sequences, with a checksum of each."""
    pieces = packing.pack(table(spark, tables_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those removed as repeats, and a digest of the words kept."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return repeats.remove_repeats(documents).select(
        "doc_id", "n_words", "n_removed", digest(kept).alias("kept_sha256")
    )


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the size of its shingle set and the group of similar documents it is in."""
    return similar.similar_groups(table(spark, tables_dir, "documents"))


def group_near_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the group of documents with nearly equal ones."""
    return fingerprints.near_fingerprints(table(spark, tables_dir, "documents"))


def compare_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart in the words they use, and which words are
    typical of each."""
    return divergence.source_divergence(table(spark, tables_dir, "documents"))


def search_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return lexical.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def find_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products with every fiftieth vector, over all vectors."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest.top_k(vectors, vectors.filter("vec_id % 50 = 0"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records of all pages as read back from the archives they were written to."""
    folder = new_run_dir(spark, "archive_pages")
    warc.write_archives(table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(spark, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep each page by its address, and the rule that says so."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return urls.judge(pages, URL_RULES).drop("url")


def extract_page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of each page."""
    return table(spark, tables_dir, "pages").select("page_id", layout.visible_text(F.col("html")).alias("text"))


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, from its text, its declared language and its source."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    model = language.fit(documents)
    found = language.identify(documents, model, declared=F.col("lang"), host=F.col("source"), suffix=F.lit(None))
    return found.select("doc_id", "language", "confidence")


def identify_page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each page, from its visible text, the language its markup declares, its
    host and the host's suffix."""
    host = urls.host_of(F.col("url"))
    pages = table(spark, tables_dir, "pages").select(
        "page_id",
        layout.visible_text(F.col("html")).alias("text"),
        F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]+)""", 1).alias("declared"),
        host.alias("host"),
        F.substring_index(host, ".", -1).alias("suffix"),
    )
    model = language.fit(table(spark, tables_dir, "documents"))
    found = language.identify(pages, model, F.col("declared"), F.col("host"), F.col("suffix"))
    return found.select("page_id", "language", "confidence")
