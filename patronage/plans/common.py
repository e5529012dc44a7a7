"""Shared inputs and default dates for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.cleaning import clean_invoice_lines, cleaning_rules, notebook_clean_lines, notebook_cleaning_rules, observation_window
from patronage.session import remembered
from patronage.sources.invoices import read_invoice_lines
from patronage.sources.tables import read_table, table_path

# Default analysis dates: calibration end / cutoff, holdout end, segmentation window start.
CUTOFF = "2011-06-30"
HOLDOUT_END = "2011-12-31"
WINDOW_START = "2011-03-01"
FORECAST_END = "2011-09-28"  # cutoff + 90 days


def invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw invoice lines with the required columns checked."""
    return read_invoice_lines(spark, table_path(tables_dir, "invoice_lines"))


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines (training order), cleaned as they are read; the constants for it are worked out once
    per session and input version."""
    lines = invoice_lines(spark, tables_dir)
    rules = remembered(spark, "cleaning_rules", [table_path(tables_dir, "invoice_lines")], lambda: cleaning_rules(lines))
    return clean_invoice_lines(lines, rules=rules)


def notebook_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines cleaned in the analysis order, likewise."""
    lines = invoice_lines(spark, tables_dir)
    rules = remembered(spark, "notebook_cleaning_rules", [table_path(tables_dir, "invoice_lines")], lambda: notebook_cleaning_rules(lines))
    return notebook_clean_lines(lines, rules=rules)


def window_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis-cleaned lines inside the segmentation window."""
    return observation_window(notebook_lines(spark, tables_dir), WINDOW_START, CUTOFF)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Any input table of ``tables_dir`` by name."""
    return read_table(spark, tables_dir, name)


def sql_with(*parts: str) -> str:
    """Join CTE definitions (repeats dropped) and a final SELECT into one statement."""
    *ctes, select = parts
    seen: list[str] = []
    for c in ctes:
        if c not in seen:
            seen.append(c)
    return ("WITH " + ",\n".join(seen) + "\n" + select) if seen else select
