"""An incremental corpus index stored as a logarithmic number of suffix arrays (Bentley and Saxe, 1980).

Each new batch gets its own suffix array (see `suffixes`), which is merge-joined with the existing
levels to find long matches. Levels of similar size are compacted, so level sizes decrease
geometrically: n batches produce O(log n) levels, and each suffix is rewritten O(log n) times.

Each level is a sorted Parquet table, and all levels use the same bucketing. Joins and compactions
therefore run per bucket, and the only shuffle is a single one of each new batch's suffixes.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict
from typing import NamedTuple, Self
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from outskirts.arguments import validate_count
from outskirts.functions.sql import (
    create_literal_df,
    with_columns,
    over_clause,
    union_by_name,
)
from outskirts.llm.suffixes import SuffixSamplingConfig, build_sorted_runs
from outskirts.llm.words import SLICE_BYTES, slice_by_size
from outskirts.sources.files import (
    list_names,
    publish_text,
    get_qualified_uri,
    read_text,
)
from outskirts.sources.scratch import materialize, scratch_scope

# A level is compacted with the newer ones unless it has more than this many times their number of suffixes.
_LEVEL_SIZE_RATIO = 1.5

_SUFFIX_SCHEMA = "doc_id long, position int, lead int, windows int"
_SUFFIX_COLUMNS = ("doc_id", "position", "lead", "windows")
_ENTRY_SCHEMA = f"head binary, {_SUFFIX_SCHEMA}, matched boolean, spare boolean"
_MATCH_SCHEMA = f"run long, {_SUFFIX_SCHEMA}"
# Parquet v2 delta-encodes the sorted heads, storing only the part that differs from the previous value.
_LEVEL_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}


class IndexLevel(NamedTuple):
    """The directory name of one suffix array and the number of suffixes it represents."""

    name: str
    suffixes: int


class SuffixIndex:
    """A suffix index stored at `path`. It is created by the first batch and must be reopened with the same settings.

    Each task processes one bucket, so set `buckets` to about one per 128 MB of text that the index will
    hold. A batch is committed once its manifest exists, so a failed batch can safely be retried. Directories
    of compacted levels are not deleted; clean them up with your own retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sampling: SuffixSamplingConfig,
        buckets: int,
    ):
        validate_count(buckets=buckets)
        self.spark = spark
        self.path = path
        self.sampling = sampling
        self.buckets = buckets
        self._settings = asdict(sampling) | {"buckets": buckets}
        manifest = {"settings": self._settings, "levels": [], "matches": []}
        if manifest_names := [
            name
            for name in list_names(spark, f"{path}/manifests")
            if name.endswith(".json")
        ]:
            manifest = json.loads(
                read_text(spark, f"{path}/manifests/{max(manifest_names)}")
            )
        if manifest["settings"] != self._settings:
            raise ValueError(f"{path} was built with {manifest['settings']}")
        self.levels = [IndexLevel(*level) for level in manifest["levels"]]
        self._matches = manifest["matches"]

    def add(self, docs: DataFrame) -> Self:
        """Index a batch of `(doc_id, text)`. Ids must be unique, non-null and new. Null text is treated as empty."""
        with scratch_scope():
            levels = self._merged_levels()
            runs = materialize(self._sorted_runs(docs))
            # Shuffle only the first suffix of each run of equal heads, so frequent passages do not skew a bucket.
            new_level = self._write_level(
                runs.filter("NOT spare").repartition(self.buckets, "head"), runs.count()
            )
            match_dfs = [runs.filter("spare"), self._read(new_level).filter("matched")]
            match_dfs += [self._merge_scan(new_level, level) for level in levels]
            match_dir = f"matches-{uuid.uuid4().hex}"
            union_by_name(*match_dfs).selectExpr(
                "xxhash64(head) AS run", *_SUFFIX_COLUMNS
            ).write.parquet(f"{self.path}/{match_dir}")
        manifest = {
            "settings": self._settings,
            "levels": [*levels, new_level],
            "matches": [*self._matches, match_dir],
        }
        publish_text(
            self.spark,
            f"{self.path}/manifests/{len(self._matches):09d}.json",
            json.dumps(manifest),
        )
        self.levels, self._matches = manifest["levels"], manifest["matches"]
        return self

    def matches(self) -> DataFrame:
        """Return `(run, doc_id, position, lead, windows)` for each suffix that shares its head with another.

        `run` is the hash of the head. Every duplicate window belongs to one of these suffixes. The result
        may contain duplicate rows, since several batches can report the same suffix.
        """
        if not self._matches:
            return create_literal_df(self.spark, _MATCH_SCHEMA, [])
        return self.spark.read.schema(_MATCH_SCHEMA).parquet(
            *(f"{self.path}/{name}" for name in self._matches)
        )

    def _merge_scan(self, new_level: IndexLevel, old_level: IndexLevel) -> DataFrame:
        """Sort-merge join two levels on `head` and return the suffixes not already matched within their own level."""
        new_df, old_df = (
            self._read(side)
            .filter("NOT spare")
            .selectExpr(
                "head", f"struct({', '.join(_SUFFIX_COLUMNS)}, matched) AS {name}"
            )
            for name, side in (("new", new_level), ("old", old_level))
        )
        joined = new_df.join(old_df.hint("merge"), "head")
        return joined.selectExpr("head", "inline(array(new, old))").filter(
            "NOT matched"
        )

    def _sorted_runs(self, docs: DataFrame) -> DataFrame:
        sampling = self.sampling

        def sort_suffixes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in slice_by_size(
                    batch, pc.binary_length(batch["text"]), SLICE_BYTES
                ):
                    yield from build_sorted_runs(
                        chunk["doc_id"].to_numpy(), chunk["text"], sampling
                    )

        return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
            sort_suffixes, _ENTRY_SCHEMA
        )

    def _merged_levels(self) -> list[IndexLevel]:
        """Compact the newest level with preceding levels within `_LEVEL_SIZE_RATIO`, and return the resulting levels."""
        retained = self.levels[:-1]
        to_merge = self.levels[-1:]
        while retained and retained[-1].suffixes <= _LEVEL_SIZE_RATIO * sum(
            level.suffixes for level in to_merge
        ):
            to_merge.append(retained.pop())
        if len(to_merge) < 2:
            return self.levels
        num_suffixes = sum(level.suffixes for level in to_merge)
        return [
            *retained,
            self._write_level(
                union_by_name(*map(self._read, to_merge)).filter("NOT spare"),
                num_suffixes,
            ),
        ]

    def _write_level(self, entries: DataFrame, num_suffixes: int) -> IndexLevel:
        """Write bucketed entries as a sorted level. The first entry per head represents the rest, which are marked `spare`."""
        over_head = over_clause(["head"], "doc_id, position")
        has_prev, has_next = (
            f"{func}(true, 1, false) {over_head}" for func in ("lag", "lead")
        )
        flagged = with_columns(
            entries, matched=f"matched OR {has_prev} OR {has_next}", spare=has_prev
        )
        level = IndexLevel(f"level_{uuid.uuid4().hex}", num_suffixes)
        writer = (
            flagged.write.format("parquet")
            .bucketBy(self.buckets, "head")
            .sortBy("head")
        )
        writer.saveAsTable(level.name, path=self._folder(level), **_LEVEL_WRITE_OPTIONS)
        self.spark.sql(f"DROP TABLE {level.name}")
        return level

    def _read(self, level: IndexLevel) -> DataFrame:
        """Read a level's entries through a short-lived external table, which gives Spark the bucketing metadata."""
        table_name = f"level_{uuid.uuid4().hex}"
        bucket_spec = (
            f"CLUSTERED BY (head) SORTED BY (head) INTO {self.buckets} BUCKETS"
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({_ENTRY_SCHEMA}) USING parquet OPTIONS (path ?) {bucket_spec}",
            [self._folder(level)],
        )
        entries = self.spark.table(table_name).alias("level")
        self.spark.sql(f"DROP TABLE {table_name}")
        return entries

    def _folder(self, level: IndexLevel) -> str:
        return unquote(get_qualified_uri(self.spark, f"{self.path}/{level.name}"))
