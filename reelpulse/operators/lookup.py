"""Many-to-one lookup joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.scratch import ScratchTable, materialize, write_scratch_table

# Hot keys are salted into slices, sized so that about this many fill an average shuffle partition.
_SLICES_PER_PARTITION = 4


class LookupJoiner:
    """Joins `rows` to lookup tables that have at most one row for each value of `keys`.

    The lookup table is materialized first to get its actual size rather than an estimate. It is
    broadcast if it is within the session's broadcast threshold. Otherwise a shuffle join is used,
    with each hot key salted across several tasks. AQE skew join handling is not enough here,
    because Spark disables it in stateful streams and next to aggregations.

    Detecting hot keys takes one extra pass over `rows` per instance. To skip that pass, provide
    precomputed counts as `sizes`: the key columns followed by a row count column.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], sizes: DataFrame | None = None
    ) -> None:
        self._rows = rows
        self._keys = list(keys)
        self._sizes = sizes

    def join(self, table: DataFrame | ScratchTable, how: str = "inner") -> DataFrame:
        """Join the rows to `table`; `how` is `inner`, `left`, `semi` or `anti`."""
        lookup = (
            table if isinstance(table, ScratchTable) else write_scratch_table(table)
        )
        if lookup.fits_broadcast:
            return self._rows.join(F.broadcast(lookup.rows), self._keys, how)
        # Salt by partition ID: it spreads even identical rows and is stable across task retries.
        salt = F.spark_partition_id() % F.col("_slices")
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        salted = self._with_slices(self._rows).withColumn("_salt", salt).drop("_slices")
        replicated = (
            self._with_slices(lookup.rows)
            .withColumn("_salt", all_salts)
            .drop("_slices")
        )
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")

    def _with_slices(self, rows: DataFrame) -> DataFrame:
        # Struct equality treats null fields as equal, so skewed null keys are salted too.
        is_hot = F.struct(*self._keys) == F.col("_hot_key")
        joined = rows.join(F.broadcast(self._hot_keys), is_hot, "left")
        return joined.withColumn("_slices", F.coalesce("_slices", F.lit(1))).drop(
            "_hot_key"
        )

    @cached_property
    def _hot_keys(self) -> DataFrame:
        """Keys with more rows than fit in one slice; at most a few per shuffle partition."""
        num_partitions = int(
            self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        if self._sizes is None:
            key_counts = materialize(
                self._rows.groupBy(*self._keys).agg(F.count("*").alias("_rows"))
            )
        else:
            key_counts = self._sizes.toDF(*self._keys, "_rows")
        total_rows = key_counts.agg(F.sum("_rows")).first()[0] or 0
        rows_per_slice = total_rows // (num_partitions * _SLICES_PER_PARTITION) + 1
        return key_counts.where(F.col("_rows") > rows_per_slice).select(
            F.struct(*self._keys).alias("_hot_key"),
            F.ceil(F.col("_rows") / rows_per_slice).cast("int").alias("_slices"),
        )


def lookup_join(
    rows: DataFrame,
    table: DataFrame | ScratchTable,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to a single lookup table; see `LookupJoiner`."""
    return LookupJoiner(rows, keys, sizes).join(table, how)
