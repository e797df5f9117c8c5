"""DuckDB reference queries for the expected output of some jobs with default parameters.

The queries favour clear correctness over speed, and the tests compare job output against them.
They read the data directory's tables by name and assume that ids are unique.
"""

_WORDS_SQL_TEMPLATE = r"""regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"""
_PLAIN_WORDS_SQL = _WORDS_SQL_TEMPLATE.format("text")
_LOWER_WORDS_SQL = _WORDS_SQL_TEMPLATE.format(
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE worded AS (SELECT doc_id, {_LOWER_WORDS_SQL} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words), 2)), lambda i: array_to_string(words[i:i + 1], ' ')
        )) AS shingle
        FROM worded WHERE len(words) > 0
    ),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ),
    shared AS (
        SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
    ),
    links AS MATERIALIZED (
        SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
    ),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION
        SELECT doc_id, b FROM reached JOIN links ON a = other
    )
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

REPEATED_WORDS_REMOVED = f"""
    WITH worded AS (SELECT doc_id, {_PLAIN_WORDS_SQL} AS words FROM documents),
    placed AS (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
               unnest(range(len(words))) AS place
        FROM worded
    ),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
        ) AS passage
        FROM placed
    ),
    judged AS (
        SELECT doc_id, word, place,
               place + 35 <= n_words AND count(*) OVER (PARTITION BY passage) > 1 AS repeated
        FROM windows
    ),
    covered AS (
        SELECT *, bool_or(repeated) OVER (
            PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING
        ) AS removed
        FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
               AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

TOP_INNER_PRODUCTS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id,
               list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
    )
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
           vec_id, score
    FROM scored QUALIFY rank <= 10
"""
