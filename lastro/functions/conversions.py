"""Type conversion and validation rules for raw values.

Each conversion consists of Spark SQL templates over ``$raw``. None of them raises on invalid input,
whether or not ANSI mode is enabled.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from string import Template


@dataclass(frozen=True)
class Conversion:
    """A target type, its conversion expression and a validation predicate for non-null input.

    ``tidied`` normalizes alternative formats of a valid value. Silver never applies it; it
    distinguishes formatting errors, which the sender can correct, from unrecoverable values.
    """

    data_type: str
    value: str = "$raw"
    accepts: str | None = None
    required: bool = False
    tidied: str = "$raw"

    def convert(self, column: str) -> str:
        """Return SQL that casts a validated ``column`` to the target type."""
        return f"try_cast({_render_template(self.value, column)} AS {self.data_type})"

    def tidy(self, column: str) -> str:
        """Return SQL that normalizes ``column`` to the accepted format where it is unambiguous."""
        return _render_template(self.tidied, column)

    def fault(self, column: str, raw_type: str) -> str | None:
        """Return a null-safe SQL predicate matching invalid values, or None if no checks apply."""
        conditions = []
        if self.required:
            conditions.append("$raw IS NULL")
            if raw_type == "string" and not self.accepts:
                conditions.append("trim($raw) = ''")
        if self.accepts:
            conditions.append(f"($raw IS NOT NULL AND NOT ({self.accepts}))")
        return _render_template(" OR ".join(conditions), column) if conditions else None


def _render_template(template: str, column: str) -> str:
    return Template(template).substitute(raw=f"`{column}`")


def _regex_conversion(data_type: str, pattern: str, tidied: str) -> Conversion:
    """Build a cast that requires a full match of ``pattern``; a plain cast is far too lenient."""
    return Conversion(
        data_type,
        accepts=rf"$raw RLIKE r'^{pattern}\z' AND try_cast($raw AS {data_type}) IS NOT NULL",
        tidied=tidied,
    )


def required(conversion: Conversion) -> Conversion:
    """Return a copy of ``conversion`` that also rejects null, empty and all-space values."""
    return replace(conversion, required=True)


def enum_conversion(labels: Sequence[str], data_type: str) -> Conversion:
    """Build a conversion from a label to its 1-based index in ``labels``, by exact match."""
    encode_cases = " ".join(
        f"WHEN '{label}' THEN {code}" for code, label in enumerate(labels, 1)
    )
    allowed_values = ", ".join(f"'{label}'" for label in labels)
    normalize_cases = " ".join(
        f"WHEN {_COLLATED_SQL} = '{label}' THEN '{label}'" for label in labels
    )
    tidied = f"CASE {normalize_cases} ELSE $raw END"
    return Conversion(
        data_type,
        f"CASE $raw {encode_cases} END",
        f"$raw IN ({allowed_values})",
        tidied=tidied,
    )


_COLLATED_SQL = "collate(trim($raw), 'UNICODE_CI_AI')"
_ISO_DATE_SQL = r"regexp_replace(trim($raw), r'^(\d\d)/(\d\d)/(\d{4})', '$$3-$$2-$$1')"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_DIGITS_SQL = "regexp_replace($raw, '[^0-9]', '')"

TEXT = Conversion("string")
DIGITS_AS_TEXT = Conversion("string", _DIGITS_SQL, "$raw RLIKE '[0-9]'")
DIGITS_AS_INT = Conversion(
    "int", _DIGITS_SQL, f"try_cast({_DIGITS_SQL} AS int) IS NOT NULL"
)
UNSIGNED_INT = _regex_conversion("int", r"\d+", tidied="trim($raw)")
INT = Conversion("int", accepts="try_cast($raw AS int) IS NOT NULL")
# NaN sorts above every number, so the upper bound rejects it too.
MONEY = Conversion("decimal(17,4)", accepts="$raw > -1e13 AND $raw < 1e13")
DATE = _regex_conversion("date", rf"{_YEAR_PATTERN}-\d\d-\d\d", tidied=_ISO_DATE_SQL)
TIMESTAMP = _regex_conversion(
    "timestamp_ntz",
    rf"{_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{{1,6}})?",
    tidied=f"replace({_ISO_DATE_SQL}, ' ', 'T')",
)
MONTH_END = Conversion(
    "date",
    "last_day(try_cast(concat(right($raw, 4), '-', left($raw, 2)) AS date))",
    rf"$raw RLIKE r'^(0[1-9]|1[0-2])/{_YEAR_PATTERN}\z'",
)
POSITIVE_FLAG = Conversion("tinyint", "if($raw > 0, 1, 0)")
LOAD_TIME = Conversion("timestamp_ntz")
