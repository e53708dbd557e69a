"""Global aggregates whose result size is independent of the row count."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyworks.workspace import checkpoint


def with_global_aggregates(df: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute aggregates over all of ``df``, such as an error rate, and add them as constant columns."""
    df = checkpoint(df)
    summary_df = df.agg(*(agg.alias(name) for name, agg in aggregates.items()))
    values = summary_df.first()
    return df.withColumns(
        {
            field.name: F.lit(values[field.name]).cast(field.dataType)
            for field in summary_df.schema
        }
    )


def sum_over_batches(
    df: DataFrame,
    batch_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``batch_func(batch)``, an array of the given shape, over all Arrow batches of ``df``.

    Intended for sums of matrix products, where BLAS is faster than one aggregate per element. Each
    task computes a partial sum and Spark combines them, so only one array is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            (batch_func(batch) for batch in batches if batch.num_rows), np.zeros(shape)
        ).ravel()
        yield pa.record_batch(
            {"slot": np.arange(total.size, dtype=np.int64), "part": total}
        )

    indices, sums = (
        df.mapInArrow(sum_partition, "slot long, part double")
        .groupBy("slot")
        .sum("part")
        .toArrow()
        .columns
    )
    result = np.zeros(shape)
    result.flat[indices.to_numpy()] = sums.to_numpy()
    return result


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model weights, without requiring a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
