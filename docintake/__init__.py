"""docintake: document intake as Spark DataFrame jobs.

Files arrive from scanners and mailboxes, texts come back from extraction and
records are typed from them.  The package turns each step of that intake into a
DataFrame operator: text validation and normalisation, invoice fields read
from text, record typing and routing, file discovery and bookkeeping, PDF
reading and rendering, and image preparation for OCR.  Failures are rows with a ``status``; one bad file or text
never stops a batch.

Sub-packages:

* ``functions``  Column expressions (text, paths, geometry, money, formats).
* ``sources``    Readers for the intake tables and file trees, and sinks.
* ``operators``  DataFrame -> DataFrame steps, built-in where possible and
                 ``mapInArrow`` over the pixel and PDF kernels where not.
* ``kernels``    Per-row numpy helpers run inside executor tasks (PNG, JPEG,
                 PDF, raster arithmetic).
* ``plans``      Whole jobs over the intake tables, one function per job.
* ``streaming``  Structured Streaming versions of the intake jobs.
"""

__all__ = ["functions", "sources", "operators", "kernels", "plans", "streaming"]
