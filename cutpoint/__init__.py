"""cutpoint: Spark DataFrame operators for scored records graded by a threshold.

The package turns a raw export of scored inspection records into an analysis
cohort and runs the study on it: bunching at the grade cutoff, trends, tests,
linear models and classifiers.  Every operator takes and returns DataFrames and
leaves the physical plan to Spark.

Subpackages:
    sources    -- table readers and writers, WKT polygon parsing
    functions  -- column expressions (parsing, hashing, grades, distributions)
    operators  -- composable DataFrame -> DataFrame operators
    plans      -- end-to-end jobs with the study's settings
    streaming  -- Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
