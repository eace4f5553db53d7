"""Text normalization, accent folding and repair for names and locations."""

import unicodedata
from collections.abc import Iterable
from functools import cache, reduce
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    contains,
    encode,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    rlike,
    translate,
    trim,
    try_validate_utf8,
    when,
)

from lauter.spec import RepairRule

REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

# Unicode blocks containing precomposed Latin letters.
_LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))


def is_ascii(text: Column | str) -> Column:
    """Check for ASCII by comparing byte and character lengths, which is much cheaper than a regex."""
    return octet_length(text) == length(text)


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def strip_combining_marks(text: Column | str) -> Column:
    """Remove combining marks. Precomposed letters keep their accents; see `fold_latin`."""
    return regexp_replace(text, r"\p{M}", "")


def whitespace_to_underscore(text: Column | str) -> Column:
    """Replace each run of ASCII whitespace with a single underscore."""
    return regexp_replace(text, r"\s+", "_")


def normalize(text: Column | str) -> Column:
    """The spelling that silver stores: ' New  South Wales' becomes 'new_south_wales'.

    Only spaces are trimmed, so outer tabs become underscores. Punctuation and no-break spaces stay.
    """
    lowered = lower(trim(text))
    # Fast path: most values are single-spaced Latin-1 (no combining marks), and a literal replace halves their cost.
    is_simple = rlike(text, lit(r"^[\x20-\xFF]*\z")) & ~contains(text, lit("  "))
    return when(is_simple, F.replace(lowered, lit(" "), lit("_"))).otherwise(
        whitespace_to_underscore(strip_combining_marks(lowered))
    )


@cache
def _latin_base_letters() -> dict[str, str]:
    decomposed = {
        letter: unicodedata.normalize("NFD", letter)
        for letter in map(chr, chain(*_LATIN_BLOCKS))
    }
    return {letter: parts[0] for letter, parts in decomposed.items() if parts != letter}


def fold_latin(text: Column) -> Column:
    """Map precomposed Latin letters to their base letter. Letters without one, such as the sharp s, are unchanged."""
    base_map = _latin_base_letters()
    return when(is_ascii(text), text).otherwise(
        translate(text, "".join(base_map), "".join(base_map.values()))
    )


def apply_rule(text: Column, rule: RepairRule) -> Column:
    """Replace all of the rule's non-overlapping matches, from left to right."""
    replace = regexp_replace if rule.regex else F.replace
    return replace(text, lit(rule.find), lit(rule.replace))


def apply_repair_rules(text: Column, rules: Iterable[RepairRule]) -> Column:
    """Apply the rules in order, each to the output of the previous one."""
    return reduce(apply_rule, rules, text)


def redecode(text: Column) -> Column:
    """Repair mojibake caused by decoding UTF-8 as Latin-1. Return null for any other text."""
    maybe_mojibake = ~is_ascii(text) & ~text.rlike(r"[^\x00-\xFF]")
    return when(
        maybe_mojibake, try_validate_utf8(encode(text, "ISO-8859-1").cast("string"))
    )
