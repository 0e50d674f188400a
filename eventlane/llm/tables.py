"""Helpers shared by the operators: staged tables and columns added in Arrow
batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eventlane import storage
from eventlane.operators.delivery import bounded_file_batches

#: Rows in one Arrow batch while a table is staged: a row may hold a long text,
#: and both sides of the exchange with Python hold whole batches.
BATCH_ROWS = 1000


def staged(df: DataFrame, label: str, **options: str) -> DataFrame:
    """``df`` written as a table under the shared working folder and read
    back, so that a lost executor costs no recomputation and later joins see
    a plain scan (whose skewed partitions Spark can split)."""
    path = storage.new_folder(df.sparkSession, label)
    with bounded_file_batches(df.sparkSession, BATCH_ROWS):
        df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_buckets(ids: DataFrame, column: str) -> DataFrame:
    """The hash buckets, out of about a million, that hold the values of
    ``column``. However many ids there are, the table is small enough to
    broadcast; joined by :func:`bucket` it tells apart most rows that have
    none of the ids, so that their other columns need no shuffle."""
    return staged(ids.select(bucket(F.col(column)).alias("_bucket")).distinct(), "id-buckets")


def bucket(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(1 << 20)).cast("int")


def without(docs: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """``docs`` less the rows whose ``column`` is among ``ids``. Only rows in
    the same buckets as an id are shuffled."""
    ids = staged(ids.select(column).where(F.col(column).isNotNull()).distinct(), "ids")
    near = F.broadcast(id_buckets(ids, column))
    same = bucket(docs[column]) == near["_bucket"]
    unsure = docs.join(near, same, "left_semi").join(ids, column, "left_anti").select(docs.columns)
    return docs.join(near, same, "left_anti").union(unsure)


def rows_where(docs: DataFrame, judge: Callable[[DataFrame, dict[str, str]], DataFrame], keep: Column) -> DataFrame:
    """The rows of ``docs`` for which ``keep``, a condition on columns that
    ``judge`` adds, holds. ``judge`` gets the rows under neutral column names,
    with a map to them, so no column of ``docs`` is hidden or changed,
    whatever its name."""
    names = {c: f"_own{i}" for i, c in enumerate(docs.columns)}
    found = judge(docs.toDF(*names.values()), names).where(keep)
    return found.select(*names.values()).toDF(*docs.columns)


def added(
    df: DataFrame,
    fields: Sequence[T.StructField],
    compute: Callable[[pa.RecordBatch], Sequence[pa.Array]],
) -> DataFrame:
    """``df`` with the columns that ``compute`` returns for each Arrow batch.
    An input column with the name of a new one is replaced, as in
    ``withColumn``; ``compute`` still sees the columns under their old names."""
    new = {f.name.lower() for f in fields}
    kept = [i for i, f in enumerate(df.schema) if f.name.lower() not in new]
    schema = T.StructType([*(df.schema[i] for i in kept), *fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = [*(batch.column(i) for i in kept), *compute(batch)]
                yield pa.RecordBatch.from_arrays(columns, names=arrow.names)

    return df.mapInArrow(run, schema)
