"""Queries that run each operator with production settings on a full corpus table.

The corpus directory contains these Parquet tables:

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``
- ``labels``: ``doc_id``, with ``quality`` and ``toxic`` as 0 or 1, for a subset of the documents
- ``embeddings``: ``vec_id`` and ``embedding``
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from loadbay.llm import bpe
from loadbay.llm.embedding_dedup import HyperplaneLSH
from loadbay.llm.language_id import LanguageIdentifier
from loadbay.llm.line_dedup import remove_repeated_runs
from loadbay.llm.minhash import BitMinHash
from loadbay.llm.mixing import Mixture, TemperatureWeights, add_token_counts_and_topics
from loadbay.llm.quality import QualityClassifier
from loadbay.llm.spot_signatures import SpotSigs
from loadbay.llm.token_files import read_token_files, write_token_files
from loadbay.llm.toxicity import ToxicityModel
from loadbay.workspace import new_folder, stage

END_OF_DOCUMENT_ID = 2

# Sample half of all tokens, downweighting the largest sources and languages.
TRAINING_MIXTURE = Mixture(
    {
        "topic": TemperatureWeights(0.5),
        "lang": TemperatureWeights(0.7),
        "source": TemperatureWeights(0.5),
    },
    token_share=0.5,
)


def packed_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as bit-packed token ids, then read back the per-document metadata."""
    folder = new_folder(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"), folder, END_OF_DOCUMENT_ID
    )
    return read_token_files(spark, folder).drop("ids")


def spot_signature_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with near-duplicate prose, ignoring boilerplate such as menus and lists."""
    return SpotSigs().near_duplicates(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate runs of lines from all documents, keeping the first occurrence."""
    return refresh_char_counts(
        remove_repeated_runs(read_table(spark, data_dir, "documents"))
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(4) == 2
    predicted = LanguageIdentifier.fit(docs.where(~held_out)).identify(docs)
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = ToxicityModel.fit(
        docs, read_labels(spark, data_dir, "toxic").where(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and flag the ones to keep."""
    docs = read_table(spark, data_dir, "documents")
    return assess_quality(docs, read_labels(spark, data_dir, "quality"))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return BitMinHash().near_duplicates(read_table(spark, data_dir, "documents"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    decoded = bpe.decode(bpe.encode(read_table(spark, data_dir, "documents")))
    return decoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9."""
    return HyperplaneLSH().near_duplicates(read_table(spark, data_dir, "embeddings"))


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling probability and sample the training mixture."""
    return draw_mixture(read_table(spark, data_dir, "documents"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col``, aliased as ``label``, from the labels table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def assess_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents that have no URL, using ``source`` as the host and ``lang`` as the path."""
    return QualityClassifier.fit(docs, labels).assess(docs, host="source", path="lang")


def draw_mixture(docs: DataFrame) -> DataFrame:
    """Add token counts and topics in one pass over the texts, then sample the training mixture."""
    tagged = add_token_counts_and_topics(docs, ["doc_id", "source", "lang"])
    return TRAINING_MIXTURE.sample(
        stage(tagged, new_folder(docs.sparkSession, "tagged"))
    )


def refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` after the text has changed."""
    return docs.withColumn("n_chars", length("text").cast("bigint"))


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
