"""Helpers for operators to read document text and add results while preserving input columns."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

from carelake.llm.arrays import iter_bounded_slices
from carelake.session import distribute_package

# ASCII whitespace that delimits words, for use inside a regex character class.
SPACE = r"\x20\x09-\x0D"

# Maximum bytes of text per batch. A longer text is processed in a batch of its own.
BATCH_BYTES = 4 * 1024 * 1024

Batches = Iterable[pa.RecordBatch]


def whole_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def nest_original_columns(
    docs: DataFrame, *cols: Column | str, without: Iterable[str] = ()
) -> DataFrame:
    """Select ``cols`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    quoted_names = [
        "`" + name.replace("`", "``") + "`" for name in docs.drop(*without).columns
    ]
    return docs.select(struct(*quoted_names).alias("row"), *cols)


def restore_original_columns(
    nested_df: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """Unnest the ``row`` struct and append ``results``, replacing any columns of the same name."""
    results = results or {}
    names = [
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return nested_df.select(
        *[col("row")[name].alias(name) for name in names],
        *[value.alias(name) for name, value in results.items()],
    )


def columns_by_name(*names: str) -> dict[str, Column]:
    return {name: col(name) for name in names}


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Distribute this package to the executors, then apply ``func`` with ``mapInArrow``."""
    distribute_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def split_batches(batches: Batches, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``BATCH_BYTES`` of ``column``, or one larger row."""
    for batch in batches:
        for row_slice in iter_bounded_slices(
            pc.binary_length(batch[column]).to_numpy(), BATCH_BYTES
        ):
            yield batch[row_slice]


def convert_column(
    docs: DataFrame,
    source_col: str,
    value: Column,
    target_col: str,
    data_type: str,
    make_converter: Callable[[], Callable[[pa.Array], pa.Array]],
) -> DataFrame:
    """Replace ``source_col`` with ``target_col``, computed from the non-null expression ``value``.

    ``make_converter`` is called once per task, so a converter can load files and cache results.
    """
    nested_df = nest_original_columns(
        docs, value.alias("value"), without=[source_col, target_col]
    )

    def convert_batches(batches: Batches) -> Batches:
        convert = make_converter()
        for batch in split_batches(batches, "value"):
            yield pa.record_batch(
                {"row": batch["row"], target_col: convert(batch["value"])}
            )

    schema = nested_df.select("row", lit(None).cast(data_type).alias(target_col)).schema
    return restore_original_columns(
        map_batches(nested_df, convert_batches, schema), columns_by_name(target_col)
    )
