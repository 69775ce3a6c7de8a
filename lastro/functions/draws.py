"""Deterministic pseudo-random values.

Each value is a hash of the seed, the value's name and the row's key columns. Unlike
``rand(seed)``, it does not depend on partitioning, row order or task retries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


@dataclass(frozen=True)
class SeededRandom:
    """Random column generator keyed by ``identity``. Different names give independent values."""

    seed: int
    subject: str
    identity: tuple[str, ...]

    def below(self, name: str, bound: int | Column) -> Column:
        """Return a uniform random integer from 0 to ``bound - 1``."""
        return F.pmod(F.xxhash64(self._label(name), *self.identity), F.lit(bound))

    def integer(self, name: str, low: int | Column, high: int | Column) -> Column:
        """Return a uniform random integer from ``low`` to ``high`` inclusive."""
        return self.below(name, high - low + 1) + low

    def money(self, name: str, low: int | Column, high: int | Column) -> Column:
        """Return a uniform random decimal amount from ``low`` to ``high`` reais, in whole cents."""
        return self.integer(name, low * 100, high * 100).cast("decimal(15,0)") * F.expr(
            "0.01"
        )

    def day(self, name: str, start: date, end: date) -> Column:
        """Return a uniform random date from ``start`` to ``end`` inclusive."""
        return F.date_add(
            F.lit(start), self.below(name, (end - start).days + 1).cast("int")
        )

    def choice(self, name: str, options: Sequence[str | int | None]) -> Column:
        """Pick one of ``options`` with equal probability."""
        literals = ", ".join(
            "NULL" if option is None else repr(option) for option in options
        )
        return F.get(
            F.expr(f"array({literals})"), self.below(name, len(options)).cast("int")
        )

    def weighted(self, name: str, weights: Mapping[str | int, int]) -> Column:
        """Pick a key of ``weights`` in proportion to its weight, which must be a small integer."""
        expanded_options = [
            option for option, weight in weights.items() for _ in range(weight)
        ]
        return self.choice(name, expanded_options)

    def uuid(self, name: str) -> Column:
        """Return a 128-bit hash as a lowercase hex string in UUID format (8-4-4-4-12)."""
        digest = F.md5(F.concat_ws(":", self._label(name), *self.identity))
        return F.regexp_replace(
            digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
        )

    def _label(self, name: str) -> Column:
        return F.lit(f"{self.seed}:{self.subject}:{name}")
