"""Pipeline that turns raw documents into packed training sequences.

Quality filtering runs first so that a low-quality document is never kept as the representative of a near-duplicate
group. Passages found in an earlier document are then removed, secrets are redacted, and the rest is tokenized and packed.
"""

from pyspark.sql import DataFrame, SparkSession

from tillsight.llm import stages, tables
from tillsight.runtime import materialize

STAGES = [
    ("quality_classifier", stages.keep_good_documents),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("substring_dedup", stages.drop_repeated_passages),
    ("secret_scan", stages.hide_secrets),
    ("best_fit_packing", stages.pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = tables.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
