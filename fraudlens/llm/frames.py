"""What the text operators share: keys for rows, and Arrow work in slices of bounded size."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudlens.llm import arrays
from fraudlens.runtime import unique_column_name

# Text that a task works on at a time. The arrays made from it are some tens of times as large.
SLICE_BYTES = 2**20

# Takes the columns of a slice of rows, the text first, and returns result columns by name.
Kernel = Callable[..., Mapping[str, object]]


def text_or_empty(text: str | Column) -> Column:
    return F.coalesce(text, F.lit(""))


def sanitise_utf8(text: str | Column) -> Column:
    """As `text_or_empty`, with U+FFFD for any bytes that are not UTF-8."""
    return F.make_valid_utf8(text_or_empty(text))


def row_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Two columns that tell documents apart even where ids are null or repeated.

    Only rows with the same id and the same text share them, so copies of a text spread evenly.
    """
    text = text_or_empty(text_col)
    return {"row_hash": F.xxhash64(id_col, text), "row_bytes": F.octet_length(text)}


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def left_join_as_struct(
    docs: DataFrame, key: Mapping[str, Column], findings: DataFrame, name: str
) -> DataFrame:
    """Add the struct `name`: the one row of `findings` with a document's `key`, or null.

    The findings are hashed in each task, which spares it sorting the much larger texts.
    """
    # With the key in columns of its own, a text that no later step reads stays out of the shuffle.
    names = {part: unique_column_name(docs, part) for part in key}
    keyed = docs.withColumns({names[part]: value for part, value in key.items()})
    found = F.struct(*findings.drop(*key).columns).alias(name)
    packed = findings.select(*[F.col(part).alias(names[part]) for part in key], found)
    return keyed.join(packed.hint("shuffle_hash"), [*names.values()], "left").drop(
        *names.values()
    )


def with_struct_fields(frame: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, in place of any columns with the same names."""
    name = unique_column_name(frame, "fields")
    packed = frame.withColumn(name, struct)
    fields = packed.schema[name].dataType.names
    return packed.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )


def iter_slices(
    columns: list[pa.Array], size: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Cut rows into slices with about `size` bytes or list items in the first column."""
    first = columns[0]
    measure = pc.list_value_length if pa.types.is_list(first.type) else pc.binary_length
    before = arrays.lengths_to_offsets(measure(first).fill_null(0).to_numpy())[:-1]
    for start, end in pairwise([*arrays.find_run_starts(before // size), len(first)]):
        yield [column[start:end] for column in columns]


def apply_kernel(
    kernel: Kernel, fields: str, *columns: Column, size: int = SLICE_BYTES
) -> Column:
    """The struct of `fields` that `kernel` computes for each row. Other columns stay in the JVM."""
    struct = StructType.fromDDL(fields)
    schema = to_arrow_schema(struct)

    @F.arrow_udf(struct)
    def in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in iter_slices(batch.flatten(), size):
                yield pa.record_batch(kernel(*part), schema=schema).to_struct_array()

    # Otherwise the optimiser copies the call into later filters and so runs it twice.
    return in_slices.asNondeterministic()(F.struct(*columns))


def flat_map(
    rows: DataFrame, kernel: Kernel, fields: str, size: int = SLICE_BYTES
) -> DataFrame:
    """The rows of `fields`, any number of them, that `kernel` makes of each slice of `rows`."""
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_slices(batch.columns, size):
                yield pa.record_batch(kernel(*part), schema=schema)

    return rows.mapInArrow(in_slices, fields)
