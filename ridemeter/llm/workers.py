"""Utilities for running Python UDFs on executors with bounded memory."""

import io
import unicodedata
import weakref
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ridemeter.sources.files import Location
from ridemeter.sources.scratch import create_scratch_dir

SLICE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Unicode has no letters or digits beyond its first four planes.
_CODE_POINT_TABLE_SIZE = 0x40000

_contexts_with_library = weakref.WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Make this package importable on all current and future executors. Runs once per application."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    if package_dir.is_dir():
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(package_dir.parent)), source.read_bytes()
                )
        target = (
            Location(spark, create_scratch_dir(spark, "library"))
            / f"{package_dir.name}-workers.zip"
        )
        target.write_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(target.path)
    _contexts_with_library.add(spark.sparkContext)


def map_bytes(
    column: Column,
    func: Callable[[list[bytes]], Sequence],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a string or binary column in slices of about ``slice_bytes``.

    Values are never split, and nulls are passed as empty bytes. Slicing limits how much text is held
    as Python objects. The executor and its Python worker hold several copies of each Arrow batch, so
    the batch size is set to ``BATCH_BYTES`` unless the session already configures it.
    """
    spark = SparkSession.active()
    distribute_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes = pc.binary_length(batch).to_numpy()
            slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // slice_bytes
            for start, end in pairwise(
                [0, *np.flatnonzero(np.diff(slice_ids)) + 1, len(batch)]
            ):
                yield pa.array(func(as_bytes(batch[start:end])), arrow_type)
        # Workers are reused across tasks, and the next task may need this memory outside Arrow's pools.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return apply_in_slices(F.coalesce(column.cast("binary"), F.lit(b"")))


def as_bytes(values: pa.Array) -> list[bytes]:
    """Convert an Arrow binary array to a list. Many times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def as_text(utf8: bytes) -> str:
    """Decode UTF-8. Spark doesn't validate its strings, so invalid sequences are replaced with U+FFFD."""
    return utf8.decode(errors="replace")


def to_code_points(text: str) -> np.ndarray:
    """Convert text to Unicode code points. Look them up in a category table with ``take(..., mode="clip")``."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def unicode_categories() -> np.ndarray:
    """Return a lookup table from code point to general category, e.g. ``Lu``. The last entry is unassigned."""
    return np.array(
        [
            unicodedata.category(chr(code_point))
            for code_point in range(_CODE_POINT_TABLE_SIZE)
        ]
    )
