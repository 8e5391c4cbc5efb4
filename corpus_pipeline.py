"""Pipeline that filters, deduplicates, samples and tokenizes raw documents into a training corpus.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Every stage
except the last preserves its input columns, including any extra ones.

Documents are filtered by ``doc_id``: rows with the same ID are kept or dropped together, and rows
with a null ID pass the filters. See each operator for how it handles null, empty and very long
text. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from loadbay.functions.columns import quote_columns
from loadbay.llm import bpe, queries
from loadbay.llm.line_dedup import remove_repeated_runs
from loadbay.llm.linking import broadcast_if_small
from loadbay.llm.minhash import BitMinHash
from loadbay.workspace import new_folder, scratch_folder, stage


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored_df = queries.assess_quality(
        docs, queries.read_labels(spark, sf_dir, "quality")
    )
    return _exclude_docs(docs, scored_df.where("NOT kept"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated runs of lines, and drop documents that become blank as a result."""
    cleaned_df = remove_repeated_runs(docs)
    filtered_df = cleaned_df.where(
        (col("n_lines_removed") == 0) | col("text").rlike(r"\S")
    )
    return queries.refresh_char_counts(filtered_df).select(quote_columns(docs.columns))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` per near-duplicate cluster, then deduplicate by ID and text."""
    duplicates_df = BitMinHash().near_duplicates(docs).where("NOT kept")
    return _exclude_docs(docs, duplicates_df).dropDuplicates(["doc_id", "text"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents sampled for the training mixture."""
    return _exclude_docs(docs, queries.draw_mixture(docs).where("NOT sampled"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count, and the SHA-256 hash of the decoded text."""
    return bpe.decode(bpe.encode(docs)).select(
        "doc_id",
        "ids",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_filter", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *filter_stages, (_, encode) = STAGES
    with scratch_folder(spark, "corpus-stages") as staging_dir:
        for _, stage_fn in filter_stages:
            docs = stage(stage_fn(spark, docs, sf_dir), staging_dir)
        return stage(encode(spark, docs, sf_dir), new_folder(spark, "corpus"))


def _exclude_docs(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    ids = broadcast_if_small(
        excluded_df.select("doc_id"), new_folder(docs.sparkSession, "dropped")
    )
    return docs.join(ids, "doc_id", "left_anti").select(quote_columns(docs.columns))
