"""Turning free-text names into column-safe identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitize_name(x: Column, prefix: str = "") -> Column:
    """Spaces and '-' become '_', other characters that are not letters, digits or '_' go,
    and leading and trailing '_' are stripped. Accented letters are letters and stay."""
    s = F.regexp_replace(x, r"[ \-]", "_")
    s = F.regexp_replace(s, r"[^\p{L}\p{N}_]", "")
    s = F.regexp_replace(s, r"^_+|_+$", "")
    return F.concat(F.lit(prefix), s) if prefix else s
