"""A table partitioned by run label and model, with partition-level overwrites."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    regexp_count,
    sha2,
    when,
)

from intentscope.operators.scores import RUN_AND_MODEL
from intentscope.sources.partitions import OverwriteTransaction, read_partitions

DECIMAL_18_9 = "decimal(18,9)"
# File systems limit names to 255 bytes; leave room for the partition column's name.
_MAX_DIR_NAME_BYTES = 240


@dataclass(frozen=True)
class RunTable:
    """The table ``name`` under ``root``, partitioned by the columns in ``by``.

    ``columns`` maps every column, including the partition columns, to its type. If ``order`` is
    set, each file holds a sorted range of a partition's rows, and rows with the same value in the
    first sort column share a file. A partition value too long for a directory name is replaced by
    its SHA-256 hash, and the original is stored in a data column.
    """

    spark: SparkSession
    root: str
    name: str
    columns: Mapping[str, str]
    file_format: str = "parquet"
    by: Sequence[str] = RUN_AND_MODEL
    order: Sequence[str] = ()

    def write(self, df: DataFrame, replacing: DataFrame | None = None) -> None:
        """Overwrite the partitions in ``df``, and those in ``replacing`` even if they get no rows."""
        with OverwriteTransaction(self.spark, self.root) as transaction:
            self.stage(transaction, df, replacing)

    def stage(
        self,
        transaction: OverwriteTransaction,
        df: DataFrame,
        replacing: DataFrame | None = None,
    ) -> None:
        """Stage a `write` to be committed together with other tables under the same root."""
        typed_df = df.selectExpr(
            *(
                f"try_cast({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )
        column_exprs = {}
        for name in self.by:
            column_exprs[f"long_{name}"] = when(_is_too_long(name), col(name))
            column_exprs[name] = when(_is_too_long(name), sha2(name, 256)).otherwise(
                col(name)
            )
        for name, dtype in self.columns.items():
            if self.file_format == "csv" and dtype == DECIMAL_18_9:
                column_exprs[name] = expr(f"format_number({name}, '0.000000000')")
        if replacing is not None:
            replacing = replacing.select(
                *(column_exprs[name].alias(name) for name in self.by)
            )
        output_df = self._arranged(typed_df.withColumns(column_exprs))
        transaction.stage(self.name, output_df, self.by, self.file_format, replacing)

    def read(self) -> DataFrame:
        stored_columns = {
            **self.columns,
            **{f"long_{name}": "string" for name in self.by},
        }
        schema = ", ".join(f"{name} {dtype}" for name, dtype in stored_columns.items())
        df = read_partitions(
            self.spark, self.root, schema, self.by, self.file_format, self.name
        )
        # Restore the few hashed values separately so partition pruning still works for the rest.
        is_hashed = " OR ".join(f"{name} RLIKE '^[0-9a-f]{{64}}$'" for name in self.by)
        restored_df = df.filter(is_hashed).withColumns(
            {name: coalesce(f"long_{name}", name) for name in self.by}
        )
        return df.filter(f"NOT ({is_hashed})").union(restored_df).select(*self.columns)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Repartition so a small table partition gets one file and a large one spans many tasks."""
        if not self.order:
            return df.hint("rebalance", *self.by)
        partitioned_df = df.repartitionByRange(*self.by, self.order[0])
        return partitioned_df.sortWithinPartitions(*self.by, *self.order)


def _is_too_long(column_name: str) -> Column:
    """Check whether a partition value could exceed the directory name limit once escaped.

    Spark may escape any ASCII character except letters, digits and ``_.-`` as three bytes.
    """
    escape_count = regexp_count(column_name, lit(r"[\p{ASCII}&&[^\w.-]]"))
    return octet_length(column_name) + 2 * escape_count > _MAX_DIR_NAME_BYTES
