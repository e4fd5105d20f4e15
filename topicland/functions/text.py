"""Text unification for spellings that a case-folding warehouse would merge."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nfc(text: Column) -> Column:
    """Unicode NFC form, computed in the JVM.

    Spark SQL has no normalization function; ``reflect`` calls the ICU normalizer that
    ships with Spark (``compose`` without compatibility mapping is NFC). NULL stays NULL.
    """
    composed = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(False))
    return F.when(text.isNotNull(), composed)


def trim_space(text: Column) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def unify_label(text: Column) -> Column:
    """NFC, tabs to spaces, white space trimmed, lower case; NULL stays NULL."""
    return F.lower(trim_space(F.translate(nfc(text), "\t", " ")))


def unify_name(text: Column) -> Column:
    """NFC, white space trimmed, lower case; NULL stays NULL."""
    return F.lower(trim_space(nfc(text)))
