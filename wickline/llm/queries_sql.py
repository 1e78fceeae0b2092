"""DuckDB reference SQL for the corpus queries, covering their full results or their model-independent columns."""

_WORDS_SQL_TEMPLATE = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_EXACT_WORDS_SQL = _WORDS_SQL_TEMPLATE.format("text")
_LOWERCASE_WORDS_SQL = _WORDS_SQL_TEMPLATE.format(
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _build_ngram_ctes(words_sql: str, ngram_size: int) -> str:
    """Build the ``texts`` and ``words`` CTEs; ``run`` is the n-gram starting at each word, or null if incomplete."""
    return f"""
        texts AS (SELECT doc_id, coalesce(text, '') AS text, {words_sql} AS list FROM documents),
        places AS (SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM texts),
        words AS (
            SELECT *, if(count(*) OVER ahead = {ngram_size}, string_agg(word, ' ') OVER ahead, NULL) AS run
            FROM places
            WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING)
        )"""


REPEATED_PASSAGES_SQL = f"""
    WITH {_build_ngram_ctes(_EXACT_WORDS_SQL, 13)},
    starts AS (SELECT *, run IS NOT NULL AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats FROM words),
    marked AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed
               FROM starts)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id)
    GROUP BY doc_id
"""

QUALITY_STATISTICS_SQL = rf"""
    WITH {_build_ngram_ctes(_EXACT_WORDS_SQL, 3)},
    starts AS (SELECT *, count(run) OVER (PARTITION BY doc_id, run) > 1 AS repeats FROM words),
    marked AS (SELECT doc_id, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS covered
               FROM starts),
    repeats AS (SELECT doc_id, count(*) AS words FROM marked WHERE covered GROUP BY doc_id),
    lined AS (
        SELECT *, [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
        FROM texts
    )
    SELECT doc_id, len(list) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(repeats.words, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM lined LEFT JOIN repeats USING (doc_id)
"""

NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ),
    components AS (SELECT vec_id, unnest(vector)::BIGINT AS x, generate_subscripts(vector, 1) AS place FROM vectors),
    scores AS (
        SELECT asking.vec_id AS query_id, other.vec_id, sum(asking.x * other.x)::BIGINT AS score
        FROM components asking JOIN components other USING (place)
        WHERE asking.vec_id % 100 = 0 AND asking.vec_id <> other.vec_id
        GROUP BY ALL
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scores
    QUALIFY rank <= 10
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE {_build_ngram_ctes(_LOWERCASE_WORDS_SQL, 5)},
    shingles AS (
        SELECT doc_id, run FROM words WHERE run IS NOT NULL
        UNION SELECT doc_id, array_to_string(list, ' ') FROM texts WHERE len(list) BETWEEN 1 AND 4
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT one.doc_id, other.doc_id AS peer
        FROM sized one JOIN sized other USING (run)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
    ),
    reached(doc_id, peer) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT reached.doc_id, links.peer FROM reached JOIN links ON reached.peer = links.doc_id
    )
    SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
           min(peer) AS component_id, doc_id = min(peer) AS kept
    FROM reached
    GROUP BY doc_id
"""

# In addition to ``documents``, this requires a ``training`` table with the ``doc_id`` of each training document.
UNIGRAM_SCORES_SQL = f"""
    WITH tokens AS (SELECT doc_id, unnest(list_append({_LOWERCASE_WORDS_SQL}, ' ')) AS token FROM documents),
    counts AS (SELECT token, count(*) AS seen FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token)
    SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known,
           (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
           sum(log10((coalesce(seen, 0) + 0.5) / (SELECT sum(seen) + 0.5 * (count(*) + 1) FROM counts))) AS base_score
    FROM tokens LEFT JOIN counts USING (token)
    GROUP BY doc_id
"""
