"""Written intermediate tables and Arrow mapping shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.session import new_job_dir
from creditflow.sinks import fs

_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(df: DataFrame, name: str) -> DataFrame:
    """df written as Parquet under the shared checkpoint folder and read back:
    later steps neither repeat its work nor depend on the executors that did it."""
    path = new_job_dir(df.sparkSession, f"corpus-{name}")
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _paths[table] = path
    return table


def dropped(table: DataFrame) -> None:
    """Remove the files of a table from written that nothing will read again."""
    fs.delete_own(table.sparkSession, _paths.pop(table))


def map_rows(df: DataFrame, make: Callable[[pa.RecordBatch], dict[str, object] | Iterator[dict[str, object]]],
             schema: str) -> DataFrame:
    """Apply make to Arrow batches. It returns the output columns as a dict,
    or yields several such dicts, named and typed as in schema."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = make(batch)
            for columns in [made] if isinstance(made, dict) else made:
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c := columns[f.name], pa.Array) and c.type == f.type
                     else c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, type=f.type)
                     for f in target], schema=target)

    return df.mapInArrow(run, schema)


def text_bytes(column: str = "text") -> F.Column:
    """A text column as its UTF-8 bytes, NULL as no bytes."""
    return F.coalesce(F.col(column).cast("string").cast("binary"), F.lit(b""))
