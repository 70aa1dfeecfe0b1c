"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage and the table directory.
All stages except the last preserve the input columns. Null and empty texts, null and duplicate
ids and empty tables are handled as documented by the operators in ``tallyport.llm``.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyport.llm.decontamination import drop_contaminated
from tallyport.llm.near_duplicates import drop_near_duplicates
from tallyport.llm.packing import pack_pieces
from tallyport.llm.quality import drop_low_quality
from tallyport.llm.queries import (
    QUALITY_THRESHOLD,
    SEQUENCE_TOKENS,
    build_quality_model,
    read_table,
    build_training_pieces,
)
from tallyport.llm.secret_scan import redact_secrets
from tallyport.llm.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are mostly low quality."""
    return drop_low_quality(docs, build_quality_model(spark, sf_dir), QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% overlap in five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 5% benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker, keeping all documents."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a sequence."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each intermediate result."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in cleaning_stages:
            docs = workspace.keep(stage(spark, docs, sf_dir))
        # Packing writes its own table, so its result stays valid after the workspace is cleaned up.
        return last_stage(spark, docs, sf_dir)
