"""Plain single-node SQL, in DuckDB's dialect, that states what a corpus query returns. The tests compare the two."""

PHRASE_COLLOCATIONS_SQL = r"""
WITH folded AS (
    SELECT coalesce(lang, 'und') AS lang,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM folded
),
occurrences AS (
    SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM pieces, range(1, 4) sizes(size)
),
counts AS (SELECT lang, words, count(*) AS a FROM occurrences GROUP BY ALL),
totals AS (SELECT lang, sum(a)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang),
candidates AS (SELECT * FROM counts WHERE len(words) > 1 AND a >= 10),
around AS (SELECT lang, unnest([words[1:2], words[2:3]]) AS words, a FROM candidates WHERE len(words) = 3),
cuts AS (
    SELECT c.*, unnest(range(1, len(c.words))) AS k
    FROM candidates c ANTI JOIN around b ON b.lang = c.lang AND b.words = c.words AND 100 * b.a >= 50 * c.a
),
weakest AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.a, head.a AS l, tail.a AS r,
           (1000000::HUGEINT * c.a * c.a // (head.a::HUGEINT * tail.a))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[1:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang)
QUALIFY rank <= 2000
"""
