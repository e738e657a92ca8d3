"""Reference DuckDB queries over the ``documents`` table, used to cross-check the Spark corpus jobs.

They count every phrase and try every edit by brute force, so they share no bound, filter or index with the operators.
"""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array({_LOWERED}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
),
counts AS MATERIALIZED (
    SELECT lang, phrase, size, count(*) AS f
    FROM (
        SELECT lang, size,
            unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS size FROM pieces)
    )
    GROUP BY ALL
),
candidates AS (SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1 AND f >= 30),
inner_phrases AS (
    SELECT lang, array_to_string(words[first:last], ' ') AS phrase, max(f) AS longer_f
    FROM candidates, unnest(range(1, size)) AS firsts (first), unnest(range(first + 1, size + 1)) AS lasts (last)
    WHERE last - first + 1 < size
    GROUP BY ALL
),
weakest_cuts AS (
    SELECT own.lang, own.phrase, own.f AS a, head.f AS l, tail.f AS r,
        (2000000 * own.f::HUGEINT // (head.f::HUGEINT + tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS cut FROM candidates) AS own
    JOIN counts AS head ON head.lang = own.lang AND head.phrase = array_to_string(words[:cut], ' ')
    JOIN counts AS tail ON tail.lang = own.lang AND tail.phrase = array_to_string(words[cut + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY own.lang, own.phrase ORDER BY score, cut) = 1
),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest_cuts JOIN totals USING (lang) LEFT JOIN inner_phrases USING (lang, phrase)
WHERE 100 * coalesce(longer_f, 0) < 80 * a
QUALIFY rank <= 2000
"""

WORD_OCCURRENCES = f"SELECT doc_id, unnest(regexp_extract_all({_LOWERED}, '[a-zÀ-ÿ]+')) AS word FROM documents"

# Reads from ``occurrences``. Two words differ by one substitution if deleting the same position makes them equal.
VARIANTS_OF_OCCURRENCES = """
WITH words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 7 GROUP BY word HAVING n >= 2
),
shortened AS MATERIALIZED (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)
),
deletions AS (SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM words)),
links (word, near) AS (
    SELECT one.word, other.word FROM shortened AS one JOIN shortened AS other USING (place, rest)
    WHERE one.word <> other.word
    UNION SELECT word, rest FROM deletions
    UNION SELECT rest, word FROM deletions
),
neighbours AS (
    SELECT links.word, count(*) AS n_near, first(near ORDER BY n DESC, near) AS commonest, max(n) AS commonest_n
    FROM links JOIN words ON words.word = near
    GROUP BY links.word
),
forms AS MATERIALIZED (
    SELECT word, if(commonest_n >= 10 * n, commonest, NULL) AS form, n, coalesce(n_near, 0) AS n_near,
        if(commonest_n >= 10 * n, commonest_n, NULL) AS form_n
    FROM words LEFT JOIN neighbours USING (word)
),
roots AS (
    WITH RECURSIVE chains (word, root, further) AS (
        SELECT word, word, form FROM forms
        UNION ALL SELECT chains.word, forms.word, form FROM chains JOIN forms ON forms.word = further
    )
    SELECT word, root FROM chains WHERE further IS NULL
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
"""

SPELLING_VARIANTS = f"WITH occurrences AS ({WORD_OCCURRENCES}) SELECT * FROM ({VARIANTS_OF_OCCURRENCES})"
