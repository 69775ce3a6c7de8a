"""Uniform sampling of foreign keys without collecting or broadcasting the parent table."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lastro import runtime
from lastro.functions.draws import SeededRandom

# Fixed so that a parent gets the same index on any cluster.
_NUM_BUCKETS = 4096


class TooFewParentsError(ValueError):
    """Raised when there are not enough parent rows to sample from."""


@dataclass(frozen=True)
class Parents:
    """Parent rows indexed from 0 to ``size - 1``, so that sampling is a join on a random index."""

    rows: DataFrame
    size: int
    description: str

    @classmethod
    def of(cls, df: DataFrame, key: str, description: str) -> "Parents":
        """Index rows by ranking the unique ``key`` within hash buckets and adding bucket offsets."""
        bucket = F.pmod(F.xxhash64(key), _NUM_BUCKETS)
        bucketed = runtime.materialize(df.withColumn("_bucket", bucket))
        bucket_sizes = dict(bucketed.groupBy("_bucket").count().collect())
        *offsets, size = accumulate(
            (bucket_sizes.get(index, 0) for index in range(_NUM_BUCKETS)), initial=0
        )
        # Pass the offsets as a single JSON string to make one JVM call instead of thousands.
        offset = F.get(
            F.from_json(F.lit(str(offsets)), "array<bigint>"), F.expr("int(_bucket)")
        )
        rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(key))
        indexed = bucketed.withColumn("_position", offset + rank - 1).drop("_bucket")
        return cls(indexed, size, description)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def require(self, min_size: int) -> "Parents":
        """Return ``self``, or raise :class:`TooFewParentsError` if ``size`` is below ``min_size``."""
        if self.size < min_size:
            message = f"cannot draw from {self.size} {self.description}: {min_size} or more needed"
            raise TooFewParentsError(message)
        return self

    def draw(self, children: DataFrame, rng: SeededRandom, *columns: str) -> DataFrame:
        """Join each child to a random parent, adding its ``columns`` (SQL expressions)."""
        return self._attach(children, rng.below("parent", max(self.size, 1)), columns)

    def draw_two(
        self,
        children: DataFrame,
        rng: SeededRandom,
        first: Sequence[str],
        second: Sequence[str],
    ) -> DataFrame:
        """Join each child to two distinct parents, sampled uniformly over ordered pairs."""
        self.require(2)
        first_position = rng.below("parent", self.size)
        second_position = (
            first_position + rng.integer("other parent", 1, self.size - 1)
        ) % self.size
        return self._attach(
            self._attach(children, first_position, first), second_position, second
        )

    def _attach(
        self, children: DataFrame, position: Column, columns: Sequence[str]
    ) -> DataFrame:
        parents = self.rows.selectExpr("_position", *columns)
        keyed_children = children.withColumn("_position", position)
        return keyed_children.join(parents, "_position").drop("_position")
