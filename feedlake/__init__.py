"""feedlake: Spark jobs that turn landed microblog responses and legacy dumps into clean tables.

The package is organised by role:

* ``sources``   -- reading landed captures, stored tables and CSV dumps; writing tables and CSV.
* ``functions`` -- reusable Column expressions (count text, markup, times, ids) and row-picking helpers.
* ``operators`` -- DataFrame -> DataFrame jobs: extraction, cleaning, de-duplication, coverage.
* ``plans``     -- the end-to-end batch ingests that append to stored tables.
* ``streaming`` -- the restartable Structured Streaming ingest.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
