"""Load school assessment workbooks into a validated, audited star schema with Apache Spark."""

__version__ = "0.1.0"
