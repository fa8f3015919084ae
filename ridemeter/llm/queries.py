"""Corpus queries that run the operators with production settings. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemeter.llm import corpus
from ridemeter.llm.byte_bpe import encode_and_decode
from ridemeter.llm.language_id import identify_language
from ridemeter.llm.line_dedup import remove_repeated_lines
from ridemeter.llm.packing import chunk_documents, assign_chunks_to_sequences
from ridemeter.llm.quality_classifier import featurize_documents, score_featurized
from ridemeter.llm.quality_rules import apply_quality_rules
from ridemeter.llm.sharding import assign_shards
from ridemeter.llm.simhash import find_near_duplicate_groups
from ridemeter.llm.tokenizing import ID_BYTES
from ridemeter.llm.top_k import quantise, top_k

SHARDS = 256
NEIGHBOURS = 20
QUERY_EVERY = 20


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    round_trip_df = encode_and_decode(
        corpus.read_documents(spark, data_dir), corpus.load_byte_tokenizer()
    )
    return round_trip_df.select(
        "doc_id",
        (F.length("ids") / ID_BYTES).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping first occurrences, and return each document's text and removed spans."""
    return remove_repeated_lines(
        corpus.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, distances from its language's reference, and whether it passes the rules."""
    return apply_quality_rules(corpus.read_documents(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(corpus.read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality. Held-out documents are excluded from training."""
    features_df = featurize_documents(corpus.read_documents(spark, data_dir))
    scored_df = score_featurized(
        features_df,
        corpus.train_quality_model(
            features_df, corpus.read_table(spark, data_dir, "labels")
        ),
    )
    return scored_df.select(
        "doc_id", corpus.is_held_out().alias("held_out"), "score", "predicted"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Held-out documents are excluded from training."""
    docs = corpus.read_documents(spark, data_dir)
    predictions_df = identify_language(docs, corpus.train_language_model(docs))
    return predictions_df.select(
        "doc_id",
        corpus.is_held_out().alias("held_out"),
        "lang_pred",
        "score",
        "rejected",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding by quantised inner product, excluding itself."""
    vectors_df = quantise(corpus.read_table(spark, data_dir, "embeddings"))
    return top_k(
        vectors_df.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors_df, NEIGHBOURS
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its lookup table slot and shard id."""
    return assign_shards(corpus.read_table(spark, data_dir, "documents"), range(SHARDS))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    chunks_df = chunk_documents(
        corpus.read_documents(spark, data_dir),
        corpus.load_word_tokenizer(),
        corpus.END_OF_DOCUMENT_ID,
    )
    return assign_chunks_to_sequences(
        chunks_df.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )
