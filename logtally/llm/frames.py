"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logtally.llm.arrays import SLICE_BYTES, iter_slices
from logtally.operators.columns import quote_identifier
from logtally.sources.scratch import materialize

Annotator = Callable[[pa.Array], Mapping[str, Sequence]]

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A hash table with this many rows and a few numeric columns takes about 100 MB.
_BROADCAST_ROWS = 1_000_000


def materialize_stage(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as a table in the shared directory and clean up its shuffle files.

    After an executor loss, Spark recovers from the table. Without this cleanup, it would keep
    the shuffle files of every stage until garbage collection finds them unreferenced.
    """
    conf = df.sparkSession.conf
    previous = conf.get(_RELEASE_SHUFFLES)
    conf.set(_RELEASE_SHUFFLES, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_RELEASE_SHUFFLES, previous)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Hint a broadcast join for a narrow numeric ``df`` if it is small, else a shuffle hash join.

    Spark's own threshold is far lower, as it cannot tell that the other side is the whole corpus.
    """
    return df.hint("broadcast" if row_count <= _BROADCAST_ROWS else "shuffle_hash")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def row_key() -> Column:
    """Return a document hash key that handles null or non-unique IDs. Duplicate rows share it."""
    return F.xxhash64("doc_id", "text")


def sanitize_text() -> Column:
    """Return ``text`` with invalid UTF-8 sequences replaced, as Arrow requires."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, based on ``name``, that is not already used in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def apply_text_filter(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``filter_fn``, which can drop rows and edit ``text`` but not add or alter other columns."""
    passthrough_columns = [
        quote_identifier(name) for name in docs.columns if name.lower() != "text"
    ]
    filtered = filter_fn(
        docs.select("text", F.struct(*passthrough_columns).alias("others"))
    )
    return filtered.select(
        *(
            name if name.lower() == "text" else f"others.{quote_identifier(name)}"
            for name in docs.columns
        )
    )


def annotate(
    docs: DataFrame,
    schema: str,
    annotator_factory: Callable[[], Annotator],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns computed from ``text`` in Python. Only the text leaves the JVM.

    Args:
        docs: The documents.
        schema: The DDL schema of the new columns.
        annotator_factory: Called once per task to create an annotator, which takes an array of
            texts and returns the new columns keyed by name.
        slice_bytes: The approximate bytes of text per annotator call, which bounds task memory.
    """
    struct_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(struct_type))

    @F.arrow_udf(struct_type)
    def annotation(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        annotator = annotator_factory()
        for batch in batches:
            for row_slice in iter_slices(batch, slice_bytes):
                results = annotator(batch[row_slice])
                columns = [
                    pa.array(results[field.name], field.type) for field in fields
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)

    passthrough_columns = [
        quote_identifier(name)
        for name in docs.columns
        if name.lower() not in struct_type.names
    ]
    # Spark cannot push a downstream filter below a generator, so the UDF is evaluated only once.
    return docs.select(
        *passthrough_columns, F.inline(F.array(annotation(sanitize_text())))
    )
