"""aidlake: Spark jobs that turn raw disaster housing-aid registrations into
validated tables, repair-need statistics and predictive models.

Subpackages:

* ``sources``   - lenient CSV ingest, type inference, table storage and CSV export
* ``functions`` - column-level helpers (exact rounding, value checks, stable keys)
* ``operators`` - DataFrame -> DataFrame transforms (cleaning, entity split,
  grouped rates, profiling, validation, sampling, revision merges)
* ``ml``        - feature encoding, MLlib models and evaluation metrics
* ``plans``     - named jobs that read tables from a folder and compose operators
* ``streaming`` - Structured Streaming versions of ingest, cleaning and revisions
"""

__version__ = "0.1.0"
