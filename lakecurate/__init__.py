"""lakecurate: curated customer and retail tables built with Spark DataFrames.

The package turns raw customer documents, engagement records, invoice lines,
workbook sheets and recorded API responses into cleaned, partitioned tables and
the reports that run on them. Every transform is a plain function from
DataFrames to a DataFrame; the jobs in ``lakecurate.plans`` and
``lakecurate.streaming`` compose them and own all input and output.
"""

__version__ = "0.1.0"
