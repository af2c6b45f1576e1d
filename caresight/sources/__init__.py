"""Reading the hospital tables and delivering report results."""

from caresight.sources.sinks import read_report, write_report
from caresight.sources.tables import load_tables, read_table, table_path

__all__ = ["load_tables", "read_table", "read_report", "table_path", "write_report"]
