"""DuckDB reference implementations of the predefined queries, where expressible in SQL."""

from string import ascii_lowercase, ascii_uppercase


def _words_sql(text: str) -> str:
    return rf"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"


def _repeated_positions_sql(length: int, within: str) -> str:
    """Build a subquery for the (doc_id, place) of words in n-grams duplicated by key `within`."""
    return f"""(
        SELECT DISTINCT doc_id, unnest(range(start, start + {length})) AS place
        FROM (
            SELECT doc_id, start
            FROM (
                SELECT doc_id, place AS start,
                    string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS size
                FROM placed
                WINDOW ahead AS (
                    PARTITION BY doc_id ORDER BY place
                    ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING
                )
            )
            WHERE size = {length}
            QUALIFY count(*) OVER (PARTITION BY {within}) > 1
        )
    )"""


_LOWER_WORDS = _words_sql(f"translate(text, '{ascii_uppercase}', '{ascii_lowercase}')")

_PLACED_WORDS = f"""
    texts AS (
        SELECT doc_id, source, coalesce(text, '') AS text, {_words_sql("text")} AS words FROM documents
    ),
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    )
"""

SUBSTRING_DEDUP = f"""
    WITH {_PLACED_WORDS}
    SELECT
        doc_id,
        count(word) AS n_words,
        count(gone.place) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone.place IS NULL), ''))
            AS kept_sha256
    FROM (SELECT doc_id FROM texts)
    LEFT JOIN placed USING (doc_id)
    LEFT JOIN {_repeated_positions_sql(35, "run")} gone USING (doc_id, place)
    GROUP BY doc_id
"""

JACCARD_COMPONENTS = f"""
    WITH RECURSIVE
    sets AS (
        SELECT doc_id, list_distinct([
            array_to_string(words[i : i + 4], ' ')
            FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)
        ]) AS shingles
        FROM (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents)
    ),
    held AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM sets
        UNION
        SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
    )
    SELECT doc_id, len(shingles) AS n_shingles, component_id
    FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
    USING (doc_id)
"""

QUALITY_VERDICTS = f"""
    WITH {_PLACED_WORDS},
    lines AS (
        SELECT doc_id, source, md5(text) AS copy, line, len({_words_sql("line")}) AS size,
            regexp_replace(lower(array_to_string({_words_sql("line")}, ' ')), '[0-9]+', '0', 'g')
                AS form
        FROM (SELECT doc_id, source, text, unnest(string_split(text, chr(10))) AS line FROM texts)
        WHERE size > 0
    ),
    judged AS (
        SELECT *, count(DISTINCT copy) OVER (PARTITION BY source, form)
            > greatest(5, count(DISTINCT copy) OVER (PARTITION BY source) / 100) AS frequent
        FROM lines
    ),
    by_lines AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS twice,
            count(*) FILTER (frequent) AS gone, sum(size) FILTER (frequent) AS lost
        FROM judged GROUP BY doc_id
    ),
    repeats AS (
        SELECT doc_id, count(*) AS covered FROM {_repeated_positions_sql(8, "doc_id, run")} GROUP BY doc_id
    )
    SELECT
        doc_id,
        len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        coalesce(twice, 0) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
        NOT base_failed AND n_words - coalesce(lost, 0) >= greatest(20, n_words / 2) AS kept,
        coalesce(gone, 0) AS n_boilerplate_lines,
        coalesce(lost, 0)::BIGINT AS n_boilerplate_words
    FROM texts LEFT JOIN by_lines USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""

# The columns of `lm_scores` that do not depend on the neural network.
WORD_COUNT_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS}, ' ')) AS token
        FROM documents JOIN folds USING (doc_id)
    ),
    counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(seen), 0)::BIGINT AS tokens, count(*) AS kinds FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
        totals.tokens AS train_tokens,
        sum(log10((coalesce(seen, 0) + 1) / (totals.tokens + kinds + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY ALL
"""
