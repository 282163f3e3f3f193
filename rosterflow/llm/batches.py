"""Apply Python functions to DataFrame rows in Arrow batches of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import batched
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterflow.sources.folders import Folder
from rosterflow.sources.scratch import get_scratch_root

# Keep batches small: Python objects and NumPy temporaries use many times the memory of the source text.
_BATCH_BYTES = 1 << 20
_BATCH_ROWS = 4096


@cache
def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the session's executors so that it does not need to be installed on them."""
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    if not package_dir.is_dir():
        return  # The package was submitted as an archive, which Spark has already distributed.
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(
        spark, Folder(spark, get_scratch_root(spark)).add_temporary_folder()
    )
    archive_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.add_bytes(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{archive_name}")


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > _BATCH_BYTES:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2))
        yield from _split_batch(batch.slice(batch.num_rows // 2))
    elif batch.num_rows:
        yield batch


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Like ``mapInArrow``, but each batch is non-empty and holds at most about a megabyte, or a single row."""
    _distribute_package(df.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(chunk for batch in batches for chunk in _split_batch(batch))

    return df.mapInArrow(process_batches, schema)


def map_columns(
    df: DataFrame,
    func: Callable,
    input_cols: Sequence[str | Column],
    output_ddl: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Like :func:`map_rows`, but ``func`` takes a batch's input columns as lists and yields one result per row."""
    output_schema = StructType.fromDDL(output_ddl)
    if conflicts := sorted(
        {name.lower() for name in keep_cols}
        & {name.lower() for name in output_schema.names}
    ):
        raise ValueError(
            f"Cannot keep {', '.join(conflicts)}: the result has its own column of that name"
        )
    schema = StructType(df.select(*keep_cols).schema.fields + output_schema.fields)
    output_types = to_arrow_schema(output_schema).types
    names = schema.names
    num_keep_cols = len(keep_cols)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = func(
                *(column.to_pylist() for column in batch.columns[num_keep_cols:])
            )
            output_arrays = map(pa.array, zip(*results, strict=True), output_types)
            yield pa.record_batch(
                [*batch.columns[:num_keep_cols], *output_arrays], names=names
            )

    renamed_df = df.select(*keep_cols, *input_cols).toDF(
        *(f"_{i}" for i in range(num_keep_cols + len(input_cols)))
    )
    return map_batches(renamed_df, process_batches, schema)


def map_rows(
    df: DataFrame,
    func: Callable,
    input_cols: Sequence[str | Column],
    output_ddl: str,
    keep_cols: Sequence[str],
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols``, and return ``keep_cols`` followed by the ``output_ddl`` columns.

    Raises ``ValueError`` if a column in ``keep_cols`` has the same name as an output column.
    """
    return map_columns(df, partial(map, func), input_cols, output_ddl, keep_cols)


def _to_record_batches(
    rows: Iterable[tuple], arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(rows, _BATCH_ROWS):
        yield pa.record_batch(
            [*map(pa.array, zip(*chunk, strict=True), arrow_schema.types)],
            schema=arrow_schema,
        )


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], output_ddl: str
) -> DataFrame:
    """Apply ``func`` to each partition, passing its rows in order as a lazy iterator of tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        return _to_record_batches(func(input_rows), arrow_schema)

    return map_batches(df, process_batches, output_ddl)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable[tuple]],
    output_ddl: str,
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must ensure that each group fits in task memory."""
    _distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(func(pa.Table.from_batches(batches)), arrow_schema)

    return df.groupBy(key).applyInArrow(process_group, output_ddl)


def filter_rows(
    df: DataFrame, predicate: Callable[..., bool], value_col: Column
) -> DataFrame:
    """Return the rows whose ``value_col`` satisfies ``predicate``. Supports arbitrary column names."""
    renamed_df = df.select("*", value_col).toDF(
        *(f"_{i}" for i in range(len(df.columns) + 1))
    )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = pa.array(map(predicate, batch.columns[-1].to_pylist()), pa.bool_())
            yield batch.select(batch.schema.names[:-1]).filter(mask)

    return map_batches(
        renamed_df, filter_batches, StructType(renamed_df.schema.fields[:-1])
    ).toDF(*df.columns)
