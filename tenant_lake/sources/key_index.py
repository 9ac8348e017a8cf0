"""Key index for append tables, so a merge only shuffles and holds its incoming keys in memory.

Keys are stored as SHA-256 digests in a few sorted *runs*: Parquet directories bucketed by digest,
sorted by tenant, and partitioned by month if the key includes a date. A merge reads only the months
and tenant range of its input, and streams those entries against a hash table of the incoming keys.

Each load adds a run. Once there are too many, the most recent runs are compacted into the new one,
which limits both the file count and write amplification. The bucket count doubles as the index
grows, but only for new runs: an existing run keeps its bucket count until it is compacted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    year,
    zeroifnull,
)
from pyspark.sql.types import DateType

from tenant_lake.operators.joins import hint_shuffle_join
from tenant_lake.session import get_shuffle_partitions
from tenant_lake.sources.location import Location
from tenant_lake.sources.schemas import LOAD_NO

FOLDER = "_index"
STATE_FILE = "_state.json"

MIN_BUCKETS = 4
KEYS_PER_BUCKET = 2**20
MAX_RUNS = 8

_ENTRY_SCHEMA = f"_digest binary, client string, key_month int, {LOAD_NO} int"


class Run(NamedTuple):
    """Metadata for one run: its load, table rows covered, months (yyyyMM) and bucket count."""

    load_no: int
    n_rows: int
    months: list[int]
    buckets: int | None = None


@dataclass(frozen=True)
class KeyIndex:
    """Snapshot of the index as of one load. Valid only if that load was committed."""

    folder: Location
    key: list[str]
    date_column: str | None
    buckets: int
    runs: list[Run]

    @classmethod
    def empty(cls, table: Location, rows: DataFrame, key: Sequence[str]) -> KeyIndex:
        date_columns = [
            name for name in key if isinstance(rows.schema[name].dataType, DateType)
        ]
        return cls(
            table / FOLDER, sorted(key), next(iter(date_columns), None), MIN_BUCKETS, []
        )

    @classmethod
    def after(cls, table: Location, load_no: int) -> KeyIndex | None:
        state_file = table / f"{FOLDER}/{load_no}/{STATE_FILE}"
        if not state_file.exists():
            return None
        state = json.loads(state_file.read_text())
        runs = [Run(*run) for run in state["runs"]]
        runs = [run._replace(buckets=run.buckets or state["buckets"]) for run in runs]
        return cls(table / FOLDER, **state | {"runs": runs})

    def add(
        self, load_no: int, rows: DataFrame, n_rows: int, unique: bool = False
    ) -> None:
        """Write a snapshot that includes a load's rows. Set ``unique`` if their keys are distinct."""
        buckets, runs, target = self.buckets, self.runs, self.folder / str(load_no)
        if n_rows:
            while buckets * KEYS_PER_BUCKET < n_rows + sum(run.n_rows for run in runs):
                buckets *= 2
            runs = self._runs_to_keep(n_rows)
            runs_to_compact = self.runs[len(runs) :]
            keys_df = rows if unique else rows.select(*self.key).distinct()
            entries = self._entries(keys_df).withColumn(LOAD_NO, lit(load_no))
            self._write(
                _union([entries, *self._read(runs_to_compact).values()]),
                buckets,
                target,
            )
            months = [int(name.partition("=")[2]) for name in target.names()]
            n_rows += sum(run.n_rows for run in runs_to_compact)
            runs = [*runs, Run(load_no, n_rows, months, buckets)]
        state = {
            "key": self.key,
            "date_column": self.date_column,
            "buckets": buckets,
            "runs": runs,
        }
        target.add_file(STATE_FILE, json.dumps(state))

    def unknown(
        self, rows: DataFrame, filter_live: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the ``rows`` whose key matches no index entry retained by ``filter_live``.

        Matching is null-safe, and the incoming keys are read several times. If they do not fit in
        one hash table per bucket, they outnumber the stored keys, so both sides are shuffled.
        """
        bucketed_dfs, shuffle_dfs = self._within_reach(rows)
        if not bucketed_dfs and not shuffle_dfs:
            return rows
        candidate_dfs = list(shuffle_dfs)
        for buckets, index_df in bucketed_dfs.items():
            digests_df = self._probes(rows, buckets).select("_digest")
            candidate_dfs.append(
                index_df.join(digests_df.hint("shuffle_hash"), "_digest", "left_semi")
            )
        existing_df = filter_live(_union(candidate_dfs)).select("_digest")
        existing_df = (
            existing_df.repartition("_digest")
            if shuffle_dfs
            else existing_df.hint("shuffle_hash")
        )
        return rows.join(existing_df, self._digest() == col("_digest"), "left_anti")

    def known(
        self, incoming_df: DataFrame, filter_live: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the incoming keys that match an index entry retained by ``filter_live``.

        ``incoming_df`` is read several times.
        """
        bucketed_dfs, shuffle_dfs = self._within_reach(incoming_df)
        if not bucketed_dfs and not shuffle_dfs:
            return incoming_df.select(*self.key).limit(0)
        matched_dfs = [
            index_df.join(
                self._probes(incoming_df, buckets).hint("shuffle_hash"), "_digest"
            )
            for buckets, index_df in bucketed_dfs.items()
        ]
        if shuffle_dfs:
            keys_df = hint_shuffle_join(
                self._probes(
                    incoming_df, get_shuffle_partitions(incoming_df.sparkSession)
                )
            )
            matched_dfs.append(_union(shuffle_dfs).join(keys_df, "_digest"))
        return filter_live(_union(matched_dfs)).select("_key.*")

    def _within_reach(
        self, incoming_df: DataFrame
    ) -> tuple[dict[int, DataFrame], list[DataFrame]]:
        """Prune the index to the months and tenant range of ``incoming_df``.

        Returns the entries with enough buckets for the incoming keys, keyed by bucket count, and
        the remaining entries, which need a shuffle join.
        """
        aggregates = (
            count("*"),
            F.min("client"),
            F.max("client"),
            collect_set("key_month"),
        )
        n_rows, min_client, max_client, months = (
            self._entries(incoming_df).agg(*aggregates).first()
        )
        runs = [
            run._replace(months=sorted({*run.months} & {*months})) for run in self.runs
        ]
        bucketed_dfs, shuffle_dfs = {}, []
        for buckets, entries in self._read([run for run in runs if run.months]).items():
            pruned_df = entries.filter(col("client").between(min_client, max_client))
            if n_rows <= buckets * KEYS_PER_BUCKET:
                bucketed_dfs[buckets] = pruned_df
            else:
                shuffle_dfs.append(pruned_df)
        return bucketed_dfs, shuffle_dfs

    def _probes(self, incoming_df: DataFrame, width: int) -> DataFrame:
        """Return each distinct ``_key``, hash-partitioned by ``_digest`` into ``width`` partitions.

        Only the keys are shuffled, because they compress and digests do not.
        """
        keys_df = (
            incoming_df.select(*self.key).distinct().repartition(width, self._digest())
        )
        return keys_df.select(
            self._digest().alias("_digest"), struct(*self.key).alias("_key")
        )

    def _runs_to_keep(self, n_rows: int) -> list[Run]:
        """Return the runs that are not compacted into the new run.

        At ``MAX_RUNS``, runs are compacted newest first until there is room for the new run and
        the next candidate is more than twice its accumulated size.
        """
        retained = list(self.runs)
        if len(retained) >= MAX_RUNS:
            while retained and (
                len(retained) >= MAX_RUNS or retained[-1].n_rows <= 2 * n_rows
            ):
                n_rows += retained.pop().n_rows
        return retained

    def _entries(self, rows: DataFrame) -> DataFrame:
        client = col("client") if "client" in self.key else lit(None)
        key_date = col(self.date_column) if self.date_column else lit(None).cast("date")
        return rows.select(
            self._digest().alias("_digest"),
            coalesce(client, lit("")).alias("client"),
            zeroifnull(100 * year(key_date) + F.month(key_date)).alias("key_month"),
        )

    def _digest(self) -> Column:
        json_options = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
        return unhex(sha2(to_json(struct(*self.key), json_options), 256))

    def _write(self, entries: DataFrame, buckets: int, target: Location) -> None:
        bucketed_df = entries.repartition(buckets, "_digest").withColumn(
            "month", col("key_month")
        )
        writer = bucketed_df.write.partitionBy("month").bucketBy(buckets, "_digest")
        with self._catalog_name() as table_name:
            writer.sortBy("client", "_digest").saveAsTable(
                table_name, "parquet", path=target.uri()
            )

    def _read(self, runs: Sequence[Run]) -> dict[int, DataFrame]:
        """Read the entries of ``runs`` into one DataFrame per bucket count."""
        return {
            buckets: self._table(
                [run for run in runs if run.buckets == buckets], buckets
            )
            for buckets in sorted({run.buckets for run in runs})
        }

    def _table(self, runs: Sequence[Run], buckets: int) -> DataFrame:
        folders = ",".join(
            f"{run.load_no}/month={month}" for run in runs for month in run.months
        )
        with self._catalog_name() as table_name:
            self.folder.spark.sql(
                f"CREATE TABLE {table_name} ({_ENTRY_SCHEMA}) USING parquet "
                f"CLUSTERED BY (_digest) INTO {buckets} BUCKETS LOCATION {{folders}}",
                folders=f"{self.folder.uri()}/{{{folders}}}",
            )
            return self.folder.spark.table(table_name)

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit, leaving its files in place.

        Spark supports bucketing only for tables registered in the catalog.
        """
        table_name = f"tenant_lake_keys_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.folder.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _union(tables: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.union(df), tables)
