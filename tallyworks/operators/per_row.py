"""Evaluate expensive per-row computations exactly once.

During predicate pushdown, the optimizer inlines the full expression of every column a filter
references, which repeats expensive work such as parsing. Both operators here act as pushdown barriers.
"""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that downstream filters can reference without recomputing them."""
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def map_values(
    rows: DataFrame,
    input_col: str,
    func: Callable[[Any], Any],
    output_col: str,
    output_type: str,
) -> DataFrame:
    """Replace ``input_col`` with ``output_col`` by applying ``func`` to each value, preserving nulls.

    Intended for formats that Spark has no built-in function for. Values are transferred in Arrow batches.
    """
    data_type = DataType.fromDDL(output_type)
    arrow_type = to_arrow_type(data_type)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                None if value is None else func(value)
                for value in batch.column(input_col).to_pylist()
            ]
            yield batch.append_column(
                "_answer", pa.array(results, arrow_type)
            ).drop_columns([input_col])

    passthrough_schema = StructType(
        [field for field in rows.schema if field.name != input_col]
    )
    return rows.mapInArrow(
        map_batches, passthrough_schema.add("_answer", data_type)
    ).withColumnRenamed("_answer", output_col)
