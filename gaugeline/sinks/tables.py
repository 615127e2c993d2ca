"""Tables stored as plain directories of files, readable by any tool or as a file stream source.

Each write is staged in a hidden directory, and its files are moved into place only once it is complete.
A failed write therefore leaves the table unchanged, and an interrupted commit is completed on the next
access. Writes whose idempotency token is already committed are skipped. Concurrent writers are not supported.

Replaced files are deleted only if the current run created them. The library never deletes anything
else, so files from earlier runs are moved to ``<path>.replaced`` for the table owner to clean up.
"""

import json
import re
import uuid
from collections.abc import Callable, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from gaugeline import storage
from gaugeline.formats import PARQUET, FileFormat, Schema
from gaugeline.operators.columns import with_columns, select_columns
from gaugeline.operators.merging import latest_fields, latest_rows
from gaugeline.operators.skew import null_safe_semi_join, null_safe_anti_join
from gaugeline.sources.tables import create_literal_table

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class FileTable:
    """Base class for file-backed tables.

    ``schema`` is required to read text formats written by another process, and to read a table
    that has not been written yet as an empty DataFrame. ``partitions`` lists the date or integer
    partition columns, each of which adds a directory level.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema | None = None,
        file_format: FileFormat = PARQUET,
        partitions: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.file_format = file_format
        self.partitions = tuple(partitions)
        self._pending, self._finished = f"{self.path}/_pending", f"{self.path}/_writes"

    def write(self, df: DataFrame, token: str | None = None) -> None:
        """Write ``df``, unless a write with the same idempotency token is already committed."""
        if token is not None and not re.fullmatch(r"[\w-]+", token):
            raise ValueError(f"{token!r} is no token: use letters, digits, '_' and '-'")
        self.schema = self.schema or df.schema
        if (
            self._is_written()
            and token
            and storage.exists(self.spark, f"{self._finished}/{token}")
        ):
            # A stateful stream commits its state while a batch is evaluated, so evaluate skipped batches too.
            df.write.format("noop").mode("append").save()
        else:
            self._store(df, token)

    def read(self) -> DataFrame:
        """Read the current table contents. Consume the result before the next write replaces its files."""
        return self._read([""] if self._is_written() else [])

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the table partitions present in ``df``, without listing the others."""
        self.schema = self.schema or df.schema
        if not (self.partitions and self._is_written()):
            return self.read()
        dir_exprs = ", ".join(
            f"'{name}=' || coalesce(string({name}), '{_NULL_PARTITION}')"
            for name in self.partitions
        )
        partition_dirs = [
            subdir
            for (subdir,) in df.selectExpr(f"concat_ws('/', {dir_exprs})")
            .distinct()
            .collect()
        ]
        return self._read(
            [
                subdir
                for subdir in partition_dirs
                if storage.exists(self.spark, f"{self.path}/{subdir}")
            ]
        )

    def rewrite(
        self,
        existing: DataFrame,
        filter_affected: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        token: str | None = None,
    ) -> None:
        """Rewrite the files containing any ``existing`` rows selected by ``filter_affected`` (copy-on-write).

        ``transform`` receives all rows in those files and returns their replacement.
        """
        file_expr = (
            f"substring_index(_metadata.file_path, '/', {-1 - len(self.partitions)})"
        )
        with_file_path = with_columns(
            existing, _file=file_expr if existing.inputFiles() else "''"
        )
        files = [
            unquote(file)
            for (file,) in filter_affected(with_file_path)
            .select("_file")
            .distinct()
            .collect()
        ]
        self._commit(transform(self._read(files)), token, files)

    def _store(self, df: DataFrame, token: str | None) -> None:
        self._commit(df, token)

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df

    def _adopt(self, df: DataFrame) -> None:
        """Guard against data loss before the first write to a directory populated by another tool."""
        if extra_cols := set(
            self.file_format.read(self.spark, self.path, mergeSchema="true").columns
        ) - set(df.columns):
            raise FileExistsError(
                f"{self.path} holds other data, with the columns {sorted(extra_cols)}"
            )

    def _commit(
        self, df: DataFrame, token: str | None, replaced_files: Sequence[str] = ()
    ) -> None:
        if not storage.exists(self.spark, self._finished) and self._data_files(
            self.path
        ):
            self._adopt(df)
        commit_id = storage.make_run_scoped_name(uuid.uuid4().hex)
        staging_dir = f"{self.path}/_{commit_id}"
        try:
            self.file_format.writer(self._arranged(df)).partitionBy(
                *self.partitions
            ).save(staging_dir)
        except Exception:
            storage.remove_if_owned(self.spark, staging_dir)
            raise
        moves = {
            f"_{commit_id}/{file}": storage.make_run_scoped_name(file)
            for file in self._data_files(staging_dir)
        }
        manifest = {
            "token": token or commit_id,
            "moves": moves,
            "replaced": replaced_files,
        }
        storage.make_folder(self.spark, self._finished)
        storage.write_bytes(
            self.spark, f"{staging_dir}/_record", json.dumps(manifest).encode()
        )
        storage.move(self.spark, f"{staging_dir}/_record", self._pending)
        self._finish(manifest)
        storage.remove_if_owned(self.spark, staging_dir)

    def _finish(self, manifest: dict) -> None:
        for staged_path, final_path in manifest["moves"].items():
            storage.move(
                self.spark, f"{self.path}/{staged_path}", f"{self.path}/{final_path}"
            )
        for file in manifest["replaced"]:
            if not storage.remove_if_owned(self.spark, f"{self.path}/{file}"):
                storage.move(
                    self.spark, f"{self.path}/{file}", f"{self.path}.replaced/{file}"
                )
        storage.move(self.spark, self._pending, f"{self._finished}/{manifest['token']}")

    def _is_written(self) -> bool:
        if storage.exists(self.spark, self._pending):
            self._finish(json.loads(storage.read_bytes(self.spark, self._pending)))
        return storage.exists(self.spark, self._finished) or bool(
            self._data_files(self.path)
        )

    def _data_files(self, directory: str) -> list[str]:
        glob_parts = [
            *(f"{name}=*" for name in self.partitions),
            self.file_format.pattern,
        ]
        paths = storage.find(self.spark, directory, "/".join(glob_parts))
        return ["/".join(path.split("/")[-len(glob_parts) :]) for path in paths]

    def _read(self, relative_paths: Sequence[str]) -> DataFrame:
        if relative_paths:
            options = {"basePath": self.path} if self.partitions else {}
            paths = [f"{self.path}/{relative_path}" for relative_path in relative_paths]
            return self.file_format.read(
                self.spark,
                paths,
                self.schema,
                pathGlobFilter=self.file_format.pattern,
                **options,
            )
        if self.schema is None:
            raise FileNotFoundError(f"nothing has been stored in {self.path}")
        return create_literal_table(self.spark, [], self.schema)


class AppendTable(FileTable):
    """A table that is appended to on each write. Write cost is independent of table size."""

    def read_last_write(self) -> DataFrame:
        """Read only the rows from the latest commit, such as the most recent in a series of snapshots."""
        if not self._is_written():
            return self._read([])
        manifest = json.loads(
            storage.read_bytes(
                self.spark, storage.get_latest_entry(self.spark, self._finished)
            )
        )
        return self._read(list(manifest["moves"].values()))


class SnapshotTable(FileTable):
    """A table or export that is fully overwritten on each write."""

    def _store(self, df: DataFrame, token: str | None) -> None:
        self._commit(df, token, self._data_files(self.path))

    def _adopt(self, df: DataFrame) -> None:
        raise FileExistsError(
            f"{self.path} holds data files that this library did not write"
        )


class KeyedTable(FileTable):
    """An upsert table with one row per key, using null-safe key matching.

    Each write must contain at most one row per key. By default, that row replaces the existing one.
    With ``keep_fields``, only its non-null fields are applied; with ``combine``, that function merges
    the two rows. Only files containing an incoming key are rewritten, each sorted by ``order``. The key
    must determine the ``partitions`` values, because only partitions with incoming rows are scanned.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: Schema | None = None,
        keep_fields: bool = False,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        partitions: Sequence[str] = (),
        order: Sequence[Column] = (),
    ):
        super().__init__(spark, path, schema, partitions=partitions)
        self.key = tuple(key)
        self._combine = combine or partial(
            self._latest, latest_fields if keep_fields else latest_rows
        )
        self._order = order

    def _store(self, df: DataFrame, token: str | None) -> None:
        keys = select_columns(df, self.key)

        def upsert(existing: DataFrame) -> DataFrame:
            versions = with_columns(
                null_safe_semi_join(existing, keys), _written="0"
            ).unionByName(with_columns(df, _written="1"))
            return (
                null_safe_anti_join(existing, keys)
                .unionByName(self._combine(versions))
                .hint("rebalance", *self.partitions)
            )

        if not self._is_written():
            self._commit(df, token)
            return
        with storage.cached(df):
            if not df.isEmpty():
                self.rewrite(
                    self.read_partitions_of(df),
                    lambda existing: null_safe_semi_join(existing, keys),
                    upsert,
                    token,
                )

    def _arranged(self, df: DataFrame) -> DataFrame:
        return (
            df.sortWithinPartitions(*self.partitions, *self._order)
            if self._order
            else df
        )

    def _latest(
        self, merge_fn: Callable[..., DataFrame], versions: DataFrame
    ) -> DataFrame:
        value_cols = [
            name for name in versions.columns if name not in (*self.key, "_written")
        ]
        return merge_fn(versions, self.key, value_cols, "_written")


def wide_column_table(
    spark: SparkSession, root: str, keyspace: str, table: str, key: Sequence[str]
) -> KeyedTable:
    """Return a table at ``<root>/<keyspace>/<table>`` that merges upserts column by column."""
    return KeyedTable(spark, f"{root}/{keyspace}/{table}", key, keep_fields=True)


def file_topic(spark: SparkSession, root: str, topic: str) -> AppendTable:
    """Return a file-backed output topic for consumers without a broker."""
    return AppendTable(spark, f"{root}/{topic}", "key string, value string")
