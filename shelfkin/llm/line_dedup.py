"""Cross-document line deduplication, backed by an index that supports incremental upserts and deletes.

A line's key is the first 128 bits of its SHA-256, computed after stripping leading and trailing ASCII
whitespace and lowercasing A-Z. The index has three tables:

    references  which document contains which key
    counts      each key's exact document count (``holders``) and lowest document id (``owner``)
    filters     per shard, a cuckoo filter of the keys that occur in two or more documents

Most lines are unique, and the filters rule them out without a lookup in the counts table. The remaining
candidates are checked against the exact counts, so a false positive never drops a line. The index never
modifies texts: once the other documents containing a line are deleted, the next run retains it again.
"""

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    lit,
    max_by,
    pmod,
    sequence,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfkin.llm.corpus import (
    select_document_texts,
    deduplicate_by_key,
    read_corpus,
    text_bytes,
    text_or_empty,
)
from shelfkin.llm.cuckoo import CuckooFilter
from shelfkin.llm.workers import map_rows, ship_package
from shelfkin.operators.joins import lookup_join, union_by_name
from shelfkin.sources.literal import create_literal_df
from shelfkin.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    write_table,
)
from shelfkin.sources.storage import Journal
from shelfkin.sources.tables import TableLocations

_SCHEMAS = {
    "references": "key binary, doc_id bigint, change bigint",
    "counts": "key binary, holders bigint, owner bigint",
    "filters": "shard bigint, tables array<binary>",
}
_MIN_PROBES_PER_TASK = 1000
_MAX_PROBES_PER_TASK = 250_000


class LineIndex:
    """An incremental index of the lines in a corpus, stored at ``path``.

    Each update writes a delta layer with only the affected references, counts and filter shards, then commits
    it to the journal. Updates are atomic and idempotent. Normalized lines shorter than ``min_length`` code
    points are never indexed or dropped. The first update fixes ``min_length`` and the number of ``shards``,
    which defaults to the number of shuffle partitions.

    A null or empty text is treated as one empty line. Rows with a null ``doc_id`` are dropped, and rows are
    deduplicated by ``doc_id``, keeping the text that sorts last.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_length: int = 10,
        shards: int | None = None,
    ):
        self._spark, self._path = spark, path
        self._journal = Journal(spark, f"{path}/journal")
        shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._state = self._journal.state or {
            "min_length": min_length,
            "shards": shards,
            "layers": [],
        }
        if self._state["min_length"] != min_length:
            raise ValueError(
                f"the index at {path} was built with min_length={self._state['min_length']}"
            )
        ship_package(spark)

    def insert(self, documents: DataFrame) -> None:
        """Upsert the documents into the index by ``doc_id``."""
        texts = select_document_texts(documents)
        self._replace(
            texts.select("doc_id"),
            self._keys(texts).select("key", "doc_id", lit(1).alias("change")),
        )

    def delete(self, documents: DataFrame) -> None:
        """Delete documents from the index by ``doc_id``. Unknown ids are ignored."""
        self._replace(
            documents.select("doc_id"),
            create_literal_df(self._spark, [], _SCHEMAS["references"]),
        )

    def compact(self) -> None:
        """Merge all layers into one to speed up reads. The old layers stay on disk."""
        layer = uuid.uuid4().hex
        self._write(
            _sum_reference_changes(self._layers("references")), layer, "references"
        )
        self._write(self.counts(), layer, "counts")
        self._write(self._latest("filters"), layer, "filters")
        self._record([layer])

    def counts(self) -> DataFrame:
        """Return each indexed ``key`` with its document count (``holders``) and lowest document id (``owner``)."""
        return self._latest("counts").where(col("holders") > 0)

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Drop lines that occur in multiple indexed documents from every document except their ``owner``.

        Lines that repeat only within one document are kept. Adds ``n_lines`` (counted before deduplication) and
        ``n_dropped``, overwriting any columns with those names; other columns pass through. A document whose
        lines are all dropped is kept with an empty text. Empty input returns no rows.
        """
        other_cols = [
            documents[f"`{name}`"]
            for name in documents.columns
            if name not in ("doc_id", "text")
        ]
        documents = deduplicate_by_key(
            documents.select("doc_id", text_or_empty().alias("text"), *other_cols),
            "doc_id",
        )
        duplicate_keys = self.counts().where(col("holders") > 1)
        dropped_positions = (
            lookup_join(
                self._suspects(self._keys(documents)), duplicate_keys, ["key"], "inner"
            )
            .where(col("doc_id") != col("owner"))
            .groupBy("doc_id")
            .agg(flatten(collect_list("positions")).alias("dropped"))
        )
        lines = col("lines")
        retained_positions = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        deduped_text = array_join(
            transform(retained_positions, lambda position: get(lines, position)), "\n"
        )
        row = (
            col("row")
            .withField("text", coalesce(deduped_text, "row.text"))
            .withField("n_lines", size(lines).cast("bigint"))
            .withField(
                "n_dropped", coalesce(array_size("dropped"), lit(0)).cast("bigint")
            )
        )
        joined = documents.select("doc_id", struct("*").alias("row")).join(
            dropped_positions, "doc_id", "left"
        )
        return (
            joined.withColumn("lines", split("row.text", "\n"))
            .select(row.alias("row"))
            .select("row.*")
        )

    def _keys(self, documents: DataFrame) -> DataFrame:
        """Return each document's distinct line keys and the ``positions`` where they occur."""
        min_length = self._state["min_length"]

        def hash_lines(
            texts: Iterator[tuple[int, bytes]],
        ) -> Iterator[tuple[int, bytes, list[int]]]:
            for doc_id, text in texts:
                positions_by_line = defaultdict(list)
                for position, line in enumerate(text.lower().split(b"\n")):
                    positions_by_line[line.strip()].append(position)
                for normalized_line, positions in positions_by_line.items():
                    if len(normalized_line.decode("utf-8", "replace")) >= min_length:
                        yield doc_id, hashlib.sha256(normalized_line).digest()[
                            :16
                        ], positions

        texts = documents.select(col("doc_id").cast("bigint"), text_bytes())
        return map_rows(
            texts, hash_lines, "doc_id bigint, key binary, positions array<int>"
        )

    def _suspects(self, keys: DataFrame) -> DataFrame:
        """Return the keys that match their shard's filter. Skewed shards are salted into several slices."""
        keys, metrics = materialize_with_metrics(keys, "line-keys", rows=count("*"))
        keys = self._addressed(keys)
        slice_size = min(
            max(metrics["rows"] // self._state["shards"], _MIN_PROBES_PER_TASK),
            _MAX_PROBES_PER_TASK,
        )
        slices = keys.groupBy("shard").agg(
            ceil(count("*") / slice_size).alias("slices")
        )
        # Small enough to broadcast: one row per shard.
        slices = broadcast(materialize(slices, "slices"))
        probes = keys.join(slices, "shard").withColumn(
            "slice", pmod(xxhash64("doc_id"), col("slices"))
        )
        filters = self._latest("filters").join(slices, "shard")
        filters = filters.select(
            "shard",
            "tables",
            explode(sequence(lit(0), col("slices") - 1)).alias("slice"),
        )
        cogrouped = (
            probes.drop("slices")
            .groupBy("shard", "slice")
            .cogroup(filters.groupBy("shard", "slice"))
        )
        return cogrouped.applyInArrow(
            _probe_filter, "doc_id bigint, key binary, positions array<int>"
        )

    def _replace(self, doc_ids: DataFrame, references: DataFrame) -> None:
        """Replace all stored references for ``doc_ids`` with ``references``."""
        layer = uuid.uuid4().hex
        stored = self._layers("references").drop("layer")
        retractions = stored.join(doc_ids, "doc_id", "left_semi").withColumn(
            "change", -col("change")
        )
        changes = self._write(
            _sum_reference_changes(union_by_name(references, retractions)),
            layer,
            "references",
        )

        affected_refs = lookup_join(
            stored, changes.select("key").distinct(), ["key"], "left_semi"
        )
        counts = (
            union_by_name(
                changes.withColumn("before", lit(0)),
                affected_refs.withColumn("before", col("change")),
            )
            .groupBy("key", "doc_id")
            .agg(F.sum("change").alias("holds"), F.sum("before").alias("before"))
            .groupBy("key")
            .agg(
                F.sum("holds").alias("holders"),
                F.min(when(col("holds") > 0, col("doc_id"))).alias("owner"),
                ((F.sum("holds") > 1) != (F.sum("before") > 1)).alias("crosses"),
            )
        )
        counts = self._write(counts, layer, "counts")

        filter_updates = self._addressed(counts.where("crosses"))
        filter_updates = filter_updates.select(
            "shard", "hash", (col("holders") > 1).alias("enters")
        )
        filters = self._latest("filters").join(
            filter_updates.select("shard").distinct(), "shard", "left_semi"
        )
        cogrouped = filter_updates.groupBy("shard").cogroup(filters.groupBy("shard"))
        self._write(
            cogrouped.applyInArrow(_update_filter, _SCHEMAS["filters"]),
            layer,
            "filters",
        )
        self._record([*self._state["layers"], layer])

    def _addressed(self, keys: DataFrame) -> DataFrame:
        shard = pmod(xxhash64(lit("shard"), "key"), lit(self._state["shards"]))
        return keys.withColumns({"shard": shard, "hash": xxhash64("key")})

    def _layers(self, table: str) -> DataFrame:
        reader = self._spark.read.schema(_SCHEMAS[table])
        layer_dfs = [
            reader.parquet(f"{self._path}/{table}/{layer}")
            for layer in self._state["layers"]
        ]
        layer_dfs = layer_dfs or [create_literal_df(self._spark, [], _SCHEMAS[table])]
        return union_by_name(
            *(df.withColumn("layer", lit(i)) for i, df in enumerate(layer_dfs))
        )

    def _latest(self, table: str) -> DataFrame:
        """Return the latest row per key across layers. The key is the table's first column."""
        df = self._layers(table)
        key_col, *value_cols, _ = df.columns
        if len(self._state["layers"]) < 2:
            return df.drop("layer")
        return df.groupBy(key_col).agg(
            *(max_by(name, "layer").alias(name) for name in value_cols)
        )

    def _write(self, df: DataFrame, layer: str, table: str) -> DataFrame:
        return write_table(df, f"{self._path}/{table}/{layer}")

    def _record(self, layers: list[str]) -> None:
        self._journal.record(self._state | {"layers": layers})
        self._state = self._journal.state


def drop_repeated_lines(documents: DataFrame, min_length: int = 10) -> DataFrame:
    """Build a new index of the documents and deduplicate their lines. See ``LineIndex`` for details."""
    index = LineIndex(
        documents.sparkSession,
        new_scratch_path(documents.sparkSession, "lines"),
        min_length,
    )
    index.insert(documents)
    return index.deduplicate(documents)


def line_dedup_digests(spark: SparkSession, tables: TableLocations) -> DataFrame:
    """Return each document's total and dropped line counts, and the SHA-256 of its deduplicated text."""
    deduped = drop_repeated_lines(
        read_corpus(spark, tables, "documents").select("doc_id", "text")
    )
    return deduped.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def _sum_reference_changes(references: DataFrame) -> DataFrame:
    return (
        references.groupBy("key", "doc_id")
        .agg(F.sum("change").alias("change"))
        .where(col("change") != 0)
    )


def _load_filter(stored: pa.Table) -> CuckooFilter:
    return CuckooFilter(stored["tables"][0].as_py() if stored.num_rows else ())


def _probe_filter(keys: pa.Table, stored: pa.Table) -> pa.Table:
    is_candidate = _load_filter(stored).contains(keys["hash"].to_numpy())
    return keys.filter(pa.array(is_candidate)).select(["doc_id", "key", "positions"])


def _update_filter(keys: pa.Table, stored: pa.Table) -> pa.Table:
    cuckoo = _load_filter(stored)
    hashes = keys["hash"].to_numpy()
    is_insert = keys["enters"].to_numpy()
    cuckoo.delete(hashes[~is_insert])
    cuckoo.insert(hashes[is_insert])
    return pa.table(
        {
            "shard": keys["shard"][:1],
            "tables": pa.array([cuckoo.tables()], pa.list_(pa.binary())),
        }
    )
