"""Pipeline stages that transform raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All but the last preserve the
input columns and update ``n_chars`` when the text changes. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.llm import tables
from tillsight.llm.markov import fit_randomness_model, build_labelled_samples
from tillsight.llm.packing import pack_pieces
from tillsight.llm.pieces import tokenize_into_pieces
from tillsight.llm.quality import QualityModel, fit_quality_model, is_held_out
from tillsight.llm.secret_scan import redact_secrets
from tillsight.llm.simhash import simhash_components
from tillsight.llm.substrings import remove_repeated_passages

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2
PACKING_TOKENIZER = "byte_bpe_50k.json"


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality model on ``docs`` using the labels in ``data_dir``, excluding the 25% holdout set."""
    return fit_quality_model(
        docs, tables.labels(spark, data_dir).filter(~is_held_out())
    )


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows that the quality classifier rejects. Null texts are scored as empty, and duplicates score the same.

    All rows are kept if the labels provide no signal, because none match ``docs`` or all have the same class.
    """
    model = train_quality_model(spark, docs, data_dir)
    return model.accepted(docs) if model.is_informed else docs


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ``doc_id`` from each SimHash cluster.

    Null and blank texts form one cluster. Rows with a null ``doc_id`` cannot represent a cluster and are dropped.
    """
    components = simhash_components(docs)
    representative_ids = components.filter(
        F.col("doc_id") == F.col("component_id")
    ).select("doc_id")
    candidates = docs.select("doc_id", F.struct("*").alias("row")).join(
        representative_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.col("row.text").desc())
    )
    return (
        candidates.withColumn("copy", row_number)
        .filter(F.col("copy") == 1)
        .select("row.*")
    )


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document. Rows left empty are kept."""
    nested = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    cleaned = remove_repeated_passages(nested).select(
        F.col("row").withField("text", F.col("text")).alias("row")
    )
    return _recompute_char_counts(cleaned.select("row.*"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets by replacing each with a placeholder. All rows are kept, and null texts remain null."""
    return _recompute_char_counts(
        redact_secrets(docs, fit_randomness_model(build_labelled_samples(docs)))
    )


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Tokenize each row into pieces with a checksum of their token ids. Null or empty text yields one EOS token."""
    pieces = tokenize_into_pieces(
        docs,
        tables.resolve_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents and assign each piece a position in a 1,024-token sequence, for ``assemble_sequences``."""
    packed = pack_pieces(tokenize_documents(docs), SEQUENCE_TOKENS)
    return packed.select(*packed.drop("ids").columns, "ids")


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )
