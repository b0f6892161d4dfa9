"""Allele text: splitting observed alleles, repeat notation and strand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A first token like "(CA)12": a parenthesised motif followed by a repeat count.
REPEAT_TOKEN = r"^\([^)]*\)[0-9]+$"
REPEAT_MOTIF = r"^(\([^)]*\))[0-9]+$"
# Base letters that have a complement; any other letter leaves a text unchanged.
COMPLEMENT_FROM = "ACGT"
COMPLEMENT_TO = "TGCA"
FOREIGN_LETTER = r"[\p{L}&&[^ACGTN]]"


def split_observed(text: Column) -> Column:
    """Split observed text on '/' the way the release format means it.

    Trailing empty tokens vanish, inner ones stay; empty text gives one empty
    token and text made only of slashes gives none. Null stays null.
    """
    stripped = F.regexp_replace(text, "/+$", "")
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, "/", -1))
    )


def expand_repeats(tokens: Column) -> Column:
    """Prefix later all-digit tokens with the first token's repeat motif.

    "(CA)2/3/T" gives "(CA)2", "(CA)3", "T". Without a repeat first token the
    tokens are returned unchanged.
    """
    first = F.try_element_at(tokens, F.lit(1))
    motif = F.when(first.rlike(REPEAT_TOKEN), F.regexp_extract(first, REPEAT_MOTIF, 1))
    return F.when(
        motif.isNull(), tokens
    ).otherwise(
        F.transform(
            tokens,
            lambda t, i: F.when((i > 0) & t.rlike(r"^[0-9]+$"), F.concat(motif, t)).otherwise(t),
        )
    )


def observed_alleles(text: Column) -> Column:
    """Allele tokens of observed text: split, then repeats expanded."""
    return expand_repeats(split_observed(text))


def complement(text: Column) -> Column:
    """Complement base letters A-T and C-G without reversing.

    Text holding any letter other than upper-case A, C, G, T or N is returned
    unchanged, as is null.
    """
    return F.when(text.rlike(FOREIGN_LETTER), text).otherwise(
        F.translate(text, COMPLEMENT_FROM, COMPLEMENT_TO)
    )


def to_plus_strand(text: Column, orient: Column) -> Column:
    """Put an allele text on the plus strand given its locus orientation."""
    return F.when(orient == "reverse", complement(text)).otherwise(text)
