"""DataFrame utilities shared across the package."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from treemill.functions.sql import quoted
from treemill.storage import MB

Record = dict[str, Any]

# XML compresses several-fold on disk and is slow to parse, so this much input justifies a task.
_PARSE_BYTES_PER_TASK = 128 * 1024
# At or above this size per core, a scan already has enough input splits to use every core.
_AUTO_SPLIT_BYTES_PER_CORE = 8 * MB

_ROWS_PER_BATCH = 1000


def column(name: str) -> Column:
    """Return the column with exactly this name, which may contain dots or backticks."""
    return F.col(quoted(name))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name; all must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a metadata DataFrame, such as a file listing or report, without launching tasks."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on input file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(df: DataFrame, min_tasks: int = 1) -> DataFrame:
    """Repartition a DataFrame evenly across cores if it is too small to have enough input splits.

    Large DataFrames are returned unchanged, so at most a few megabytes per core are shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df)
    num_partitions = max(min_tasks, min(cores, size_bytes // _PARSE_BYTES_PER_TASK))
    if num_partitions < 2 or size_bytes >= cores * _AUTO_SPLIT_BYTES_PER_CORE:
        return df
    return df.repartition(num_partitions)


def map_file_rows(
    df: DataFrame, func: Callable[[Iterator[Record]], Iterator[Record]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows as dicts; for rows describing files or byte ranges."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return df.mapInArrow(map_batches, output_schema)
