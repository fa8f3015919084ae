"""Table readers, the holdout split, and the default models and tokenizers for a corpus directory.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
- ``labels``: ``doc_id`` and ``quality`` (1 for high-quality text) for a subset of the documents.
- ``embeddings``: ``vec_id`` and ``embedding``, an array of floats.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemeter.llm.byte_bpe import BytePairTokenizer
from ridemeter.llm.language_id import LanguageModel, fit_language_model
from ridemeter.llm.quality_classifier import QualityModel, fit_quality_model
from ridemeter.llm.word_tokenizer import WordTokenizer
from ridemeter.operators.evaluation import ensure_parallelism
from ridemeter.sources.scratch import materialize

END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from a Parquet file or directory."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents with enough parallelism for expensive per-row processing."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return true for the 25% of documents held out from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identification model on the training split."""
    return fit_language_model(docs.filter(~is_held_out()))


def train_quality_model(features: DataFrame, labels: DataFrame) -> QualityModel:
    """Train a quality model on the document features of the training split.

    Documents whose labels are all 1 are the positive examples; the entire split is the unlabelled set.
    """
    train_features = features.filter(~is_held_out())
    positives = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .filter("quality = 1")
    )
    return fit_quality_model(
        materialize(train_features.join(materialize(positives), "doc_id", "left_semi")),
        train_features,
    )


def load_byte_tokenizer(vocab_dir: str | None = None) -> BytePairTokenizer:
    """Load the lossless multilingual byte-level BPE tokenizer."""
    return BytePairTokenizer.from_file("byte_bpe_multi_50k.tiktoken", vocab_dir)


def load_word_tokenizer(vocab_dir: str | None = None) -> WordTokenizer:
    """Load the lowercase tokenizer used to count tokens and pack training sequences."""
    return WordTokenizer.from_file("word_bpe_49k.json", vocab_dir)
