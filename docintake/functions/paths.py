"""Path arithmetic on string columns, following the standard path rules."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffix: the last '.' and what follows it, when that '.' is not the first
# character of the name and at least one character follows it.
_SUFFIX = r"(?s)^.+(\.[^.]+)$"
_EXTENSION = r"(?s)^.+\.([^.]+)$"
_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def suffix(path: Column | str) -> Column:
    """Suffix with its dot (``.gz`` for ``a.tar.gz``); empty for ``.hidden``, ``dot.``, ``noext``."""
    return F.regexp_extract(file_name(path), _SUFFIX, 1)


def stem(path: Column | str) -> Column:
    """File name without its suffix."""
    name = file_name(path)
    return F.substring(name, F.lit(1), F.length(name) - F.length(suffix(path)))


def extension(path: Column | str) -> Column:
    """Suffix without its dot, case kept; empty when the name has none."""
    return F.regexp_extract(file_name(path), _EXTENSION, 1)


def path_join(*parts: Column | str) -> Column:
    """Join segments with ``/``; a leading ``./`` disappears and doubled slashes become one.

    A URI scheme's ``//`` (``file://``, ``s3a://``) is left alone.
    """
    joined = F.concat_ws("/", *[_col(p) for p in parts])
    collapsed = F.regexp_replace(joined, r"(?<!:)/{2,}", "/")
    return F.regexp_replace(collapsed, r"^(\./)+", "")


def _bare(root: str) -> str:
    """``root`` without URI scheme and outer slashes."""
    return re.sub(_SCHEME, "", root).strip("/")


def relative_to(path: Column | str, root: str) -> Column:
    """Path below ``root``; a listing reports ``file:/x`` where a user writes ``/x`` or ``file:///x``."""
    bare = F.regexp_replace(F.regexp_replace(_col(path), _SCHEME, ""), r"^/+", "")
    prefix = _bare(root) + "/"
    return F.when(F.startswith(bare, F.lit(prefix)), F.substring(bare, len(prefix) + 1, 1 << 30))
