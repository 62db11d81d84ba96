"""DuckDB reference SQL for the inbox manifest, used as a test oracle."""

INBOX_MANIFEST_SQL = r"""
WITH named AS (
    SELECT file_path, octet_length(file_bytes) AS size_bytes, string_split(file_path, '/')[-1] AS name
    FROM inbox_files),
matched AS (
    SELECT *, CASE WHEN regexp_matches(name, '^transactions_[0-9]{8}\.txt') THEN 'transactions'
                   WHEN regexp_matches(name, '^terminals_[0-9]{8}\.xlsx') THEN 'terminals'
                   WHEN regexp_matches(name, '^passport_blacklist_[0-9]{8}\.xlsx') THEN 'blacklist' END AS feed,
           regexp_extract(name, '[0-9]{8}') AS digits
    FROM named),
dated AS (
    SELECT *, CASE WHEN feed IS NOT NULL AND NOT ends_with(digits, '0000')
                   THEN CAST(try_strptime(digits, '%d%m%Y') AS DATE) END AS batch_date
    FROM matched),
judged AS (
    SELECT *, CASE WHEN feed IS NULL THEN 'unmatched'
                   WHEN NOT regexp_matches(name, '\.(txt|csv|xlsx)$') THEN 'skipped'
                   WHEN batch_date IS NULL THEN 'bad_date' ELSE 'ready' END AS status
    FROM dated)
SELECT file_path, feed, batch_date, status, size_bytes,
       IF(status = 'ready', CAST(dense_rank() OVER (PARTITION BY status ORDER BY batch_date) AS INTEGER), NULL)
       AS batch_no,
       IF(status = 'ready', file_path = max(file_path) OVER (PARTITION BY status, feed, batch_date), NULL) AS is_last
FROM judged
"""
