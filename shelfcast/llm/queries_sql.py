"""DuckDB SQL equivalents of two corpus reports, matching on text rather than on hashes or fingerprints."""

from string import ascii_lowercase, ascii_uppercase


def _lower(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


_WORDS = rf"regexp_extract_all({_lower('text')}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_STRIPPED = r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS n FROM benchmark WHERE len(words) > 0),
item_windows AS (SELECT item_id, unnest([words[i : i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS w FROM items),
doc_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - n + 2)) AS first_word,
        unnest([words[i : i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS w
    FROM docs, (SELECT DISTINCT n FROM items)),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first_word, first_word + len(w))) AS word
    FROM doc_windows JOIN item_windows USING (w)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

REPEATED_LINES = f"""
WITH docs AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM docs),
keyed AS (SELECT *, {_lower(_STRIPPED)} AS line_key FROM lines),
judged AS (SELECT *, len(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""
