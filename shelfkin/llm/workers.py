"""Run this package's Python functions on the executors."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfkin.sources.scratch import new_scratch_path
from shelfkin.sources.storage import Folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ROW_BATCH_SIZE = 512
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "code"))
    name = f"shelfkin-{uuid.uuid4().hex}.zip"
    folder.add_bytes(name, buffer.getvalue())
    sc.addPyFile(f"{folder.uri}/{name}")
    _shipped_app_ids.add(sc.applicationId)


def map_rows(
    df: DataFrame,
    partition_fn: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``partition_fn`` as tuples. Rows are transferred in small Arrow batches."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = iter(partition_fn(_iter_rows(batches)))
        while rows := list(islice(results, _ROW_BATCH_SIZE)):
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))), schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROW_BATCH_SIZE):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(start, _ROW_BATCH_SIZE).columns
                ),
                strict=True,
            )
