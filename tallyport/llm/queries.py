"""Queries that run the corpus operators with production settings on a directory of tables.

The directory holds ``documents``, ``labels``, ``benchmark`` and ``embeddings``, each as a Parquet
file or directory named ``<table>.parquet``. Every model excludes one fold of the documents from
training. Its query marks that fold as ``held_out`` so that accuracy can be measured.
"""

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyport.functions.sql import Sql, literal, is_in
from tallyport.llm.chosen_path import ChosenPathForest
from tallyport.llm.decontamination import measure_contamination
from tallyport.llm.language import fit_language_identifier, identify_languages
from tallyport.llm.licenses import scan_licenses
from tallyport.llm.near_duplicates import find_near_duplicates
from tallyport.llm.neighbours import build_vector_index, find_nearest_neighbours
from tallyport.llm.packing import pack_pieces
from tallyport.llm.perplexity import score_texts
from tallyport.llm.pitman_yor import fit_language_model
from tallyport.llm.quality import QualityModel, fit_quality, score_quality
from tallyport.llm.secret_rules import BASE_RULES, RULES
from tallyport.llm.secret_scan import find_secrets
from tallyport.llm.token_pieces import tokenize_into_pieces
from tallyport.llm.toxicity import fit_toxicity, score_toxicity
from tallyport.operators.frames import with_columns, project

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7

SEQUENCE_TOKENS = 4_096
EOS_TOKEN_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

QUERY_SPACING = 20
NUM_NEIGHBOURS = 20


class Fold(NamedTuple):
    """A holdout fold, where ``crc32(doc_id) % modulus == remainder``. Null ids are in no fold."""

    modulus: int
    remainder: int

    @property
    def held_out(self) -> Sql:
        """A SQL predicate that is true for rows in this fold."""
        return f"(crc32(string(doc_id)) % {self.modulus} <=> {self.remainder})"

    def others(self, df: DataFrame) -> DataFrame:
        """Return the training split: the rows of all other folds."""
        return df.filter(f"doc_id IS NOT NULL AND NOT {self.held_out}")


LANGUAGE_FOLD = Fold(4, 2)
TOXICITY_FOLD = Fold(3, 1)
LANGUAGE_MODEL_FOLD = Fold(7, 2)
QUALITY_FOLD = Fold(5, 0)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labelled documents in ``data_dir``."""
    labels = project(read_table(spark, data_dir, "labels"), "doc_id", label="quality")
    return fit_quality(
        read_table(spark, data_dir, "documents"), QUALITY_FOLD.others(labels)
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` into checksummed pieces. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID, by_word=True
    )
    return with_columns(pieces, ids_crc32="crc32(ids)")


def _add_prediction(scores: DataFrame, fold: Fold, threshold: float) -> DataFrame:
    prediction = f"int(score >= {threshold}D)"
    return project(
        scores, "doc_id", held_out=fold.held_out, score="score", predicted=prediction
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with its probability and an ``accepted`` flag."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_identifier(LANGUAGE_FOLD.others(docs))
    )
    held_out = f"{LANGUAGE_FOLD.held_out} AS held_out"
    return project(predictions, "doc_id", held_out, "lang_pred", "score", "accepted")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 85% shingle similarity and keep the first of each cluster."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), ChosenPathForest(threshold=0.85)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences declared in each document and the matching sentences."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return with_columns(
        scanned, **{c: f"array_join({c}, ',')" for c in ("licenses", "sentences")}
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be toxic."""
    docs = read_table(spark, data_dir, "documents")
    labels = project(read_table(spark, data_dir, "labels"), "doc_id", label="toxic")
    model = fit_toxicity(docs, TOXICITY_FOLD.others(labels))
    return _add_prediction(
        score_toxicity(docs, model), TOXICITY_FOLD, TOXICITY_THRESHOLD
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a language model trained on the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(LANGUAGE_MODEL_FOLD.others(docs))
    return project(
        score_texts(docs, model),
        "doc_id",
        f"{LANGUAGE_MODEL_FOLD.held_out} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.franchise.tokens}L AS train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the token pieces of all documents into training sequences."""
    pieces = build_training_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's secrets, with a digest of the base rules' findings."""
    kinds = f"array({', '.join(literal(rule.kind) for rule in RULES)})"
    sort_key = f"s -> struct(s.start, array_position({kinds}, s.kind), s.kind, s.end)"
    findings = find_secrets(read_table(spark, data_dir, "documents"))

    def format_spans(spans: Sql) -> Sql:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base_kinds = [rule.kind for rule in BASE_RULES]
    base_spans = f"filter(spans, s -> {is_in('s.kind', base_kinds)})"
    return project(
        with_columns(findings, spans=f"sort_array(transform(spans, {sort_key}))"),
        "doc_id",
        **{
            f"n_{kind}": f"bigint(size(filter(spans, s -> s.kind = '{kind}')))"
            for kind in base_kinds
        },
        base_sha256=f"sha2({format_spans(base_spans)}, 256)",
        spans=format_spans("spans"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours, by inner product, of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(f"vec_id % {QUERY_SPACING} = 0")
    return find_nearest_neighbours(queries, build_vector_index(vectors), NUM_NEIGHBOURS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each document is to be of good quality."""
    scores = score_quality(
        read_table(spark, data_dir, "documents"), build_quality_model(spark, data_dir)
    )
    return _add_prediction(scores, QUALITY_FOLD, QUALITY_THRESHOLD)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark, with a digest of the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return project(
        measure_contamination(docs, benchmark),
        "doc_id",
        "n_words",
        "n_hit",
        n_items="bigint(size(items))",
        items_sha256="sha2(array_join(sort_array(cast(items AS array<string>)), ','), 256)",
        contaminated="contaminated",
    )


QUERIES = (
    document_languages,
    near_duplicate_classes,
    document_licenses,
    toxicity_scores,
    language_model_scores,
    packed_pieces,
    secret_findings,
    embedding_neighbours,
    quality_scores,
    benchmark_contamination,
)
