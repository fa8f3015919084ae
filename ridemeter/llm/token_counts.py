"""Incrementally maintained token totals by source, language and tokenizer version.

Totals are additive, so a batch of signed deltas is applied without rescanning the corpus: an insert
adds a document and its tokens, a delete subtracts them, and an update adds the difference. A change
to a document's source or language is represented as a delete and an insert.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemeter.llm.tokenizing import ENCODE_BATCH_BYTES, ID_BYTES, Tokenizer
from ridemeter.llm.workers import map_bytes
from ridemeter.sources.files import Location, draft_folder

GROUP_KEY = ("source", "lang", "tokenizer_version")

_SCHEMA = (
    "source string, lang string, tokenizer_version string, "
    "n_docs long, n_tokens long, docs_change long, tokens_change long"
)


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``tokenizer_version`` and ``n_tokens``, the token count of the full text (0 if null or empty)."""

    def count_batch_tokens(texts: list[bytes]) -> list[int]:
        return [len(ids) // ID_BYTES for ids in tokenizer.encode_all(texts)]

    n_tokens = map_bytes(F.col("text"), count_batch_tokens, "long", ENCODE_BATCH_BYTES)
    return docs.withColumns(
        {"tokenizer_version": F.lit(tokenizer.version), "n_tokens": n_tokens}
    )


def build_insert_deltas(counts_df: DataFrame) -> DataFrame:
    """Build deltas that add these documents to the totals. Combine deltas with ``unionByName``."""
    return _changes(counts_df, 1, _count_or_zero("n_tokens"))


def build_delete_deltas(counts_df: DataFrame) -> DataFrame:
    """Build deltas that subtract these documents from the totals."""
    return _changes(counts_df, -1, -_count_or_zero("n_tokens"))


def build_update_deltas(counts_df: DataFrame) -> DataFrame:
    """Build deltas for documents whose token count changed from ``previous_tokens`` to ``n_tokens``."""
    return _changes(
        counts_df, 0, _count_or_zero("n_tokens") - _count_or_zero("previous_tokens")
    )


class TokenRollup:
    """Snapshots of the totals after each batch of deltas, stored as plain Parquet under ``path/batch=N``.

    Batch ids are consecutive from 0, as in Structured Streaming, so :meth:`commit` can be passed to
    ``foreachBatch``. Concurrent writers are not supported.

    A null source or language forms its own group, a null count is treated as 0, and rows are not
    deduplicated. Other columns are ignored. An empty batch is committed with unchanged totals. A
    group is dropped when both of its totals are 0; deletes with no matching insert make them negative.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._root = Location(spark, path)
        self._root.make_folder()

    def commit(self, deltas_df: DataFrame, batch_id: int) -> bool:
        """Commit ``deltas_df`` as batch ``batch_id`` and return whether it was applied.

        Commits are idempotent: an existing batch is skipped without any computation. The new totals
        are renamed into place only once fully written, so a failed attempt is safe to retry.
        """
        if self._folder(batch_id).exists():
            return False
        if batch_id != 0 and not self._folder(batch_id - 1).exists():
            raise ValueError(
                f"batch {batch_id} can't be committed before batch {batch_id - 1}"
            )
        counts_df = deltas_df.select(*GROUP_KEY, "docs_change", "tokens_change")
        counts_df = counts_df.withColumns(
            {"n_docs": F.col("docs_change"), "n_tokens": F.col("tokens_change")}
        )
        if batch_id:
            counts_df = counts_df.unionByName(
                self.totals(batch_id - 1), allowMissingColumns=True
            )
        sums = [
            F.sum(_count_or_zero(name)).alias(name)
            for name in ("n_docs", "n_tokens", "docs_change", "tokens_change")
        ]
        with draft_folder(self._root) as staging_dir:
            counts_df.groupBy(*GROUP_KEY).agg(*sums).write.mode("append").parquet(
                staging_dir.path
            )
            staging_dir.publish(self._folder(batch_id))
        return True

    def totals(self, batch_id: int | None = None) -> DataFrame:
        """Return each group's ``n_docs`` and ``n_tokens`` as of ``batch_id`` (default: the latest batch)."""
        if batch_id is None:
            batch_id = self.history().agg(F.max("batch")).first()[0]
        snapshot_df = (
            self.history()
            if batch_id is None
            else self._spark.read.schema(_SCHEMA).parquet(self._folder(batch_id).path)
        )
        return snapshot_df.filter("n_docs != 0 OR n_tokens != 0").select(
            *GROUP_KEY, "n_docs", "n_tokens"
        )

    def history(self) -> DataFrame:
        """Return the totals after every ``batch``, along with its ``docs_change`` and ``tokens_change``."""
        return self._spark.read.schema(f"{_SCHEMA}, batch long").parquet(
            self._root.path
        )

    def _folder(self, batch_id: int) -> Location:
        return self._root / f"batch={batch_id}"


def _count_or_zero(col_name: str) -> Column:
    return F.coalesce(F.col(col_name).cast("long"), F.lit(0))


def _changes(counts_df: DataFrame, doc_delta: int, token_delta: Column) -> DataFrame:
    group_cols = [F.col(name).cast("string") for name in GROUP_KEY]
    return counts_df.select(
        *group_cols,
        F.lit(doc_delta).cast("long").alias("docs_change"),
        token_delta.alias("tokens_change"),
    )
