"""DuckDB SQL equivalent of grant file splitting, used as a reference implementation in tests."""

GRANT_RECORDS = """
SELECT file_no, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record_xml
FROM (
    SELECT file_no, flatten(list_transform(
        string_split(content, '<?xml version="1.0"'),
        lambda piece: regexp_extract_all(piece, '(?s)<us-patent-grant.*?</us-patent-grant>')
    )) AS records
    FROM (SELECT DISTINCT file_no, content FROM grant_files)
)
"""
