"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All but the last preserve the input columns, regardless of their names. Every stage processes texts
without truncation, treats rows with a null id like any other, and supports empty input.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemeter.llm import corpus
from ridemeter.llm.columns import has_word
from ridemeter.llm.language_id import identify_language
from ridemeter.llm.line_dedup import remove_repeated_lines
from ridemeter.llm.packing import chunk_documents, assign_chunks_to_sequences
from ridemeter.llm.quality_classifier import featurize_documents, score_quality
from ridemeter.llm.simhash import drop_near_duplicates
from ridemeter.operators.evaluation import ensure_parallelism
from ridemeter.sources.scratch import materialize, materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose language can't be identified confidently, such as null texts and texts without letters.

    A null ``lang`` only excludes a document from training. Duplicate rows are all kept or all dropped.
    """
    predictions = identify_language(
        _with_document_struct(docs), corpus.train_language_model(docs)
    )
    return predictions.filter(~F.col("rejected")).select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with a quality classifier that uses the trusted ones in ``labels`` as positive examples.

    Null texts and texts without words are always dropped. If fewer than two documents are trusted,
    nothing else is dropped. Duplicate rows are all kept or all dropped.
    """
    train_features = featurize_documents(docs.filter(~corpus.is_held_out()))
    model = corpus.train_quality_model(
        train_features, corpus.read_table(spark, data_dir, "labels")
    )
    return (
        score_quality(_with_document_struct(docs), model)
        .filter("predicted = 1")
        .select("document.*")
    )


def drop_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and update ``n_chars``.

    Documents that lose all their words are dropped. Null and empty texts are unchanged. Rows with the
    same id and text are not deduplicated against each other.
    """
    is_unchanged = F.col("n_lines_removed") == 0
    # Blank the text inside the struct so that it is shuffled only once, as a top-level column.
    wrapped = _with_document_struct(docs).withColumn(
        "document", F.col("document").withField("text", F.lit(""))
    )
    cleaned = remove_repeated_lines(wrapped).filter(
        is_unchanged | has_word(F.col("text"))
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars",
            F.when(is_unchanged, document["n_chars"]).otherwise(F.length("text")),
        )
    return cleaned.select(document.alias("document")).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id from each group of near duplicates.

    Null texts and texts without words form one group. Null ids sort last, and a hash of the text breaks ties.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document chunk with its packed ``ids``, their checksum, and its position in a training sequence.

    A null or empty text yields only the end-of-document token. Duplicate rows are packed separately,
    and extra columns are ignored.
    """
    chunks = chunk_documents(
        docs, corpus.load_word_tokenizer(), corpus.END_OF_DOCUMENT_ID
    )
    return assign_chunks_to_sequences(chunks).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet on shared storage and deleted once the next is written.
    """
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    docs = corpus.read_table(spark, sf_dir, "documents")
    with ExitStack() as stack:
        for stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(
                    materialized(stage(spark, ensure_parallelism(docs), sf_dir))
                )
        return materialize(final_stage(spark, ensure_parallelism(docs), sf_dir))


def _with_document_struct(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, and nest the full row in ``document`` so output columns can't overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))
