"""Per-row helpers that run inside executor tasks.

They work on one file's bytes or one raster at a time with numpy and the
standard library, and raise :class:`DecodeError` (or a subclass) for input
they cannot handle; the operators turn that into a failure row.
"""


class DecodeError(ValueError):
    """The bytes cannot be read as the format they claim."""


class Unsupported(DecodeError):
    """The bytes are valid but use a feature this reader does not handle."""
