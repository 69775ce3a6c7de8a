"""Text normalization and tokenization for name matching."""

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_name(column: str, keep: str = "") -> Column:
    """Lowercase a name and strip accents, keeping only a-z, digits and characters in ``keep``."""
    disallowed_pattern = f"[^a-z0-9{re.escape(keep)}]+"

    # Spark has no built-in Unicode normalization, so use a vectorized Arrow UDF.
    @F.arrow_udf("string")
    def normalise_batch(names: pa.Array) -> pa.Array:
        lowercased = pc.utf8_lower(pc.utf8_normalize(names, "NFD"))
        return pc.replace_substring_regex(lowercased, disallowed_pattern, "")

    return normalise_batch(column)


def trigrams(column: str) -> Column:
    """Return a string's distinct character trigrams; empty if it has under three characters."""
    return F.array_distinct(F.regexp_extract_all(column, F.lit("(?s)(?=(...))")))
