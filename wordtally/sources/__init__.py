"""Sources and sinks: corpus tables, folders of text files, TSV results and Parquet tables."""
