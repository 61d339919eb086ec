"""Queries that run each corpus operator on a full table in a data directory, reducing large outputs to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm import stages, tables
from tillsight.llm.batches import text_or_empty
from tillsight.llm.byte_bpe import ByteBpe
from tillsight.llm.embedding_dedup import group_similar_embeddings
from tillsight.llm.license_scan import find_licenses
from tillsight.llm.main_text import extract_main_text
from tillsight.llm.markov import fit_randomness_model, build_labelled_samples
from tillsight.llm.neighbours import VectorIndex
from tillsight.llm.packing import pack_pieces
from tillsight.llm.quality import QUALITY_THRESHOLD, is_held_out
from tillsight.llm.simhash import simhash_components
from tillsight.llm.substrings import remove_repeated_passages

NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label and flag the representative to keep from each cluster."""
    components = group_similar_embeddings(tables.read_embeddings(spark, data_dir))
    return components.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    return pack_pieces(
        stages.tokenize_documents(tables.read_documents(spark, data_dir)).drop("ids"),
        stages.SEQUENCE_TOKENS,
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(tables.read_pages(spark, data_dir)).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_repeated_blocks",
        "n_marked_blocks",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding the vector itself."""
    embeddings = tables.read_embeddings(spark, data_dir)
    return VectorIndex(embeddings).search(
        embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages duplicated from earlier documents, and hash the remaining text."""
    normalized_text = F.trim(
        F.regexp_replace(text_or_empty("text"), r"\s{2,}|[\x09-\x0D]", " ")
    )
    cleaned = remove_repeated_passages(
        tables.read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the holdout labels."""
    docs = tables.read_documents(spark, data_dir)
    model = stages.train_quality_model(spark, docs, data_dir)
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    components = simhash_components(tables.read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, highest notice containment score and first match position."""
    docs = tables.read_documents(spark, data_dir)
    license_stats = (
        find_licenses(docs)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_licenses"),
            F.array_join(F.sort_array(F.collect_list("license")), ",").alias(
                "licenses"
            ),
            F.max("containment").alias("containment"),
            F.min("first_word").alias("first_word"),
        )
    )
    return (
        docs.select("doc_id")
        .join(license_stats, "doc_id", "left")
        .fillna({"n_licenses": 0, "licenses": ""})
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    codec = ByteBpe(spark, tables.resolve_tokenizer_path(RANK_FILE))
    encoded = codec.encode(
        tables.read_documents(spark, data_dir).select("doc_id", "text")
    )
    summary_cols = {
        "n_tokens": F.size("ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("ids").cast("array<string>"), ","), 256
        ),
    }
    decoded = codec.decode(encoded.withColumns(summary_cols))
    return decoded.select(
        "doc_id", *summary_cols, F.sha2("decoded", 256).alias("decoded_sha256")
    )
