"""Column functions on names, codes and case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_SAFE = r"\x00-\x7F\p{Ll}"


def fold_ascii(c: Column) -> Column:
    """Lower-case A-Z only; accented and other non-ASCII letters are kept.

    ``lower`` would also fold 'É'; class tables store documents folded this
    narrower way, so the length in characters never changes. ``lower`` takes whole
    texts where it changes nothing else, and in others the runs between characters
    that it might change; looking up each character, as ``translate`` does, is
    several times slower.
    """
    # Besides ASCII, small letters are safe: lower() keeps them.
    runs = F.regexp_extract_all(c, F.lit(rf"[{_SAFE}]+|[^{_SAFE}]+"), F.lit(0))
    apart = F.array_join(F.transform(runs, lambda run: F.when(run.rlike(f"^[{_SAFE}]"), F.lower(run)).otherwise(run)), "")
    ascii_only = F.length(c) == F.octet_length(c)
    return F.when(ascii_only | c.rlike(rf"^[{_SAFE}]*+\z"), F.lower(c)).otherwise(apart)


def short_class_name(class_fqn: Column, prefix_length: int = 19) -> Column:
    """Class discriminator without its fixed-length package prefix ('' if shorter)."""
    return F.when(class_fqn.isNull(), None).otherwise(
        F.substring(class_fqn, prefix_length + 1, 1 << 30)
    )


def ref_code(c: Column) -> Column:
    """Second ':'-separated field of a coded reference, '' when there is none."""
    return F.split_part(c, F.lit(":"), F.lit(2))


def strip_last(c: Column, n: int) -> Column:
    """The text without its last ``n`` characters."""
    return F.substring(c, F.lit(1), F.greatest(F.length(c) - n, F.lit(0)))


def revision_generation(rev: Column) -> Column:
    """Integer generation of a revision string '<generation>-<hash>'."""
    return F.substring_index(rev, "-", 1).try_cast("bigint")
