"""DuckDB statements over the ``payment_feed`` table stating what the feed readers return."""

# The byte-order mark that may start a file's header line.
BOM = "\ufeff"

HEADER_NORMALIZATION_SQL = f"""
SELECT file_name, CAST(pos AS BIGINT) AS position, raw_name,
       lower(regexp_replace(regexp_replace(raw_name, '^{BOM}', ''), '^\\s+|\\s+$', '', 'g')) AS column_name
FROM (
  SELECT file_name, unnest(string_split(line, ',')) AS raw_name,
         unnest(generate_series(1, len(string_split(line, ',')))) AS pos
  FROM payment_feed WHERE line_no = 1) h
"""

FEED_ROW_IDS_SQL = """
SELECT file_name, line_no, row_number() OVER (ORDER BY file_name, line_no) AS tx_rowid
FROM payment_feed WHERE line_no > 1 AND line <> ''
"""
