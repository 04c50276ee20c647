"""The text operators applied to the tables of a data folder.

Every function takes the session and the folder that holds
``documents.parquet``, ``pages.parquet``, ``benchmark.parquet`` and
``labels.parquet``, reads whole tables and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm import (decontaminate, licenses, line_quality, main_text, packing, sentence_pieces, simhash,
                            url_rules, warc)
from cinelytics.llm.scratch import scratch_folder, stored
from cinelytics.llm.tokens import default_tokenizer
from cinelytics.sources.tables import table_path

# Host, start of the path and verdict of each address rule.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, over four-word shingles and four bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, max_bits=4)


def _is_held_out() -> Column:
    """One document in five, by a checksum of its id, takes no part in fitting."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, data_dir: str) -> line_quality.LineModel:
    """The line model fitted on labelled documents that are not held out."""
    labels = _table(spark, data_dir, "labels").filter(~_is_held_out())
    return line_quality.fit(_table(spark, data_dir, "documents"), labels)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, whether it was held out of fitting, and the decision."""
    scored = line_quality.score(_table(spark, data_dir, "documents"), quality_model(spark, data_dir))
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score",
                         (F.col("score") >= line_quality.THRESHOLD).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and where it stands."""
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 2048 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), default_tokenizer())


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page may be used, by the address rules and its aliases."""
    return url_rules.judge(_table(spark, data_dir, "pages"), URL_RULES)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return licenses.scan(_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives and read back, with the size and digest of its content."""
    archives = warc.write_pages(_table(spark, data_dir, "pages"), scratch_folder(spark, "warc"))
    read = stored(warc.read_pages(archives).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest",
        "record_type", "refers_to"), "records")
    # A revisit has the content of the record it refers to.
    full = (read.filter("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to"))
            .agg(F.max("payload_bytes").alias("referred_bytes")))
    return (read.join(full, "refers_to", "left")
            .select("page_id", F.coalesce("payload_bytes", "referred_bytes").alias("payload_bytes"),
                    "payload_digest", "record_type", "refers_to"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page."""
    pages = _table(spark, data_dir, "pages")
    return main_text.extract(pages, main_text.fit(pages))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as counts and digests."""
    model = sentence_pieces.default_model()
    encoded = sentence_pieces.encode(_table(spark, data_dir, "documents"), model)
    return sentence_pieces.decode(encoded, model).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
