"""Plain DuckDB SQL reference implementations of the corpus reports that can be expressed in SQL."""

_SPACE = r"\x20\x09-\x0D"
_SPACE_AND_PUNCTUATION = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_TEXT = "coalesce(text, '')"
_LOWERED = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _split_sql(text_expr: str, separators: str = _SPACE) -> str:
    return f"regexp_extract_all({text_expr}, '[^{separators}]+')"


def _unnest_with_position_sql(list_expr: str, alias: str) -> str:
    return (
        f"unnest({list_expr}) AS {alias}, generate_subscripts({list_expr}, 1) AS place"
    )


def _passages_sql(table: str, key_column: str, width: int) -> str:
    """Build a query for the ``passage`` of up to ``width`` words starting at each of ``words``, and its ``size``."""
    lead_exprs = ", ".join(f"lead(word, {offset}) OVER text" for offset in range(width))
    return f"""SELECT *, concat_ws(' ', {lead_exprs}) AS passage, least(n_words - place + 1, {width}) AS size
    FROM (SELECT {key_column}, len(words) AS n_words, {_unnest_with_position_sql("words", "word")} FROM {table})
    WINDOW text AS (PARTITION BY {key_column} ORDER BY place)"""


REPEATED_PASSAGE_REPORT = f"""
WITH docs AS (SELECT doc_id, {_split_sql(_TEXT)} AS words FROM documents),
passages AS ({_passages_sql("docs", "doc_id", 35)}),
repeated AS (FROM passages WHERE size = 35 QUALIFY count(*) OVER (PARTITION BY passage) > 1),
removed AS (SELECT DISTINCT doc_id, place + unnest(range(35)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS remaining
    FROM passages ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(remaining, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)"""

SHARED_LINE_REPORT = f"""
WITH docs AS (
    SELECT doc_id, string_split({_TEXT}, chr(10)) AS lines, string_split({_LOWERED}, chr(10)) AS keys FROM documents),
lines AS (
    SELECT doc_id, {_unnest_with_position_sql("lines", "line")},
        regexp_replace(unnest(keys), '^[{_SPACE}]+|[{_SPACE}]+$', '', 'g') AS key
    FROM docs),
keepers AS (
    SELECT key, max(doc_id) AS keeper FROM lines
    WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (SELECT *, coalesce(doc_id < keeper, false) AS dropped FROM lines LEFT JOIN keepers USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id"""

NEAR_DUPLICATE_REPORT = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_split_sql(_LOWERED)} AS words FROM documents),
shingles AS (SELECT DISTINCT doc_id, passage FROM ({_passages_sql("docs", "doc_id", 5)}) WHERE size = 5 OR place = 1),
sizes AS (SELECT doc_id, count(passage) AS n_shingles FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
held AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (passage)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))),
reached AS (
    SELECT doc_id, doc_id AS member FROM docs
    UNION SELECT reached.doc_id, other FROM reached JOIN links ON member = links.doc_id)
SELECT doc_id, n_shingles, min(member) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""

# Language model report columns that do not depend on the attention model. Requires a ``held_out`` input column.
UNIGRAM_SCORES = f"""
WITH tokens AS (SELECT doc_id, held_out, unnest({_split_sql(_LOWERED)} || [' ']) AS token FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS train_tokens, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (train_tokens + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, train_tokens"""

# Quality report columns that do not depend on the line-level rules.
QUALITY_MEASURES = f"""
WITH docs AS (
    SELECT doc_id, text, {_split_sql(_TEXT)} AS words,
        list_filter(string_split({_TEXT}, chr(10)), lambda line: regexp_matches(line, '[^{_SPACE}]')) AS lines
    FROM documents),
repeated AS (
    FROM ({_passages_sql("docs", "doc_id", 8)}) WHERE size = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n FROM (SELECT doc_id, place + unnest(range(8)) AS place FROM repeated)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace({_TEXT}, '[{_SPACE}]', '', 'g')) AS word_chars,
    len(regexp_extract_all({_TEXT}, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)"""

CONTAMINATION_REPORT = f"""
WITH docs AS (SELECT doc_id, {_split_sql(_LOWERED, _SPACE_AND_PUNCTUATION)} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_split_sql(_LOWERED, _SPACE_AND_PUNCTUATION)} AS words FROM benchmark),
wanted AS (
    SELECT DISTINCT item, word, passage, size FROM ({_passages_sql("items", "item", 10)}) WHERE size = 10 OR place = 1),
matches AS (
    SELECT doc_id, item, place + unnest(range(wanted.size)) AS place
    FROM ({_passages_sql("docs", "doc_id", 10)}) found JOIN wanted USING (word)
    WHERE starts_with(found.passage || ' ', wanted.passage || ' ')),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n, list_sort(list(DISTINCT item)) AS ids FROM matches GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""
