"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, text_sha256
FROM (SELECT doc_id,
             sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
      FROM documents)
WINDOW equal AS (PARTITION BY text_sha256)"""

ARCHIVE_ROUND_TRIP = """
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string(list_transform(
           regexp_extract_all(unhex(sha1(payload))::BIT::VARCHAR, '.{5}'),
           lambda bits: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits)::INT + 1]), '')
           AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload,
             min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
      FROM pages)"""
