"""Verdict label codes.

Verdicts are compared exactly: case and white space matter, so ``TRUE`` or
`` true`` are not ``true``.  Anything outside the known lists (including null
and the empty string) falls into the last class of each scheme.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six-class scheme: these verdicts get codes 0..4 in this order; every other
# value (``pants-fire`` included) gets code 5.
SIX_CLASS_VERDICTS = ["true", "mostly-true", "half-true", "barely-true", "false"]
SIX_CLASS_OTHER = 5

# Two-class scheme: these verdicts are class 0 (mostly true); every other
# value is class 1.
TRUE_SIDE_VERDICTS = ["true", "mostly-true", "half-true", "barely-true"]

# The full list of valid verdict ratings.
KNOWN_VERDICTS = ["true", "mostly-true", "half-true", "barely-true", "false", "pants-fire"]


def label_ordinal(verdict: Column | str) -> Column:
    """Six-class code of a verdict as an int column."""
    col = F.col(verdict) if isinstance(verdict, str) else verdict
    expr = None
    for code, name in enumerate(SIX_CLASS_VERDICTS):
        cond = col == F.lit(name)
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(SIX_CLASS_OTHER)).cast("int")


def label_binary(verdict: Column | str) -> Column:
    """Two-class code of a verdict: 0 for the true side, 1 for anything else."""
    col = F.col(verdict) if isinstance(verdict, str) else verdict
    return F.when(col.isin(*TRUE_SIDE_VERDICTS), F.lit(0)).otherwise(F.lit(1)).cast("int")


def label_for_scheme(verdict: Column | str, num_classes: int) -> Column:
    """The label code for a two- or six-class model."""
    if num_classes == 2:
        return label_binary(verdict)
    if num_classes == 6:
        return label_ordinal(verdict)
    raise ValueError(f"no label scheme with {num_classes} classes")


def known_verdict(verdict: Column | str) -> Column:
    """True when the verdict is exactly one of the valid ratings (null gives false)."""
    col = F.col(verdict) if isinstance(verdict, str) else verdict
    return F.coalesce(col.isin(*KNOWN_VERDICTS), F.lit(False))
