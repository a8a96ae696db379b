"""Table readers, survey-file readers and the per-site CSV / JSON writers."""

from tidelist.sources.tables import ROW_SEQ, SCHEMAS, SurveyTables, conform, read_table, table_path

__all__ = ["ROW_SEQ", "SCHEMAS", "SurveyTables", "conform", "read_table", "table_path"]
