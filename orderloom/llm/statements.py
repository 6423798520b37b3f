"""DuckDB reference queries that tests use to validate the report columns expressible in SQL."""

_ASCII_LOWER_SQL = """translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"""
_WORDS_SQL = (
    rf"regexp_extract_all({_ASCII_LOWER_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

LICENSE_NAMES_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
places AS (
  SELECT doc_id, unnest(range(len(words))) AS place,
         unnest([words[i + 1 : i + 3] FOR i IN range(len(words))]) AS words
  FROM texts),
hits AS (
  SELECT doc_id, place, CASE
    WHEN words[:2] = ['mit', 'license'] THEN 'mit'
    WHEN words[:2] = ['apache', 'license'] THEN 'apache'
    WHEN words = ['general', 'public', 'license'] THEN 'gpl' END AS label
  FROM places WHERE label IS NOT NULL)
SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY ALL
"""

WARC_RECORDS_SQL = """
WITH payloads AS (
  SELECT page_id, coalesce(html, '') AS payload, CASE WHEN strlen(html) >= 1000
    THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
  FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
  FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(text) AS text_sha256
FROM texts WINDOW copies AS (PARTITION BY text)
"""

EXACT_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark),
windows AS (
  SELECT item_id, least(len(words), 10) AS size,
         unnest([words[i + 1 : i + 10] FOR i IN range(greatest(len(words) - 9, 1))]) AS words
  FROM items WHERE len(words) > 0),
runs AS (
  SELECT doc_id, size, unnest(range(len(words))) AS start,
         unnest([words[i + 1 : i + size] FOR i IN range(len(words))]) AS words
  FROM texts, (SELECT DISTINCT size FROM windows)),
hits AS (
  SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
  FROM runs JOIN windows USING (size, words))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY ALL
"""
