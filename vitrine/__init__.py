"""vitrine: a PySpark engine for comparing retail product catalogues across shops.

Landed shop responses are mapped to one product record, cleaned, deduplicated,
modelled as a star schema on Parquet and summarised by pricing, discount, stock,
brand and data-quality reports.  Every job is a DataFrame plan: Spark decides
how to scan, shuffle and aggregate.
"""

__version__ = "0.1.0"
