"""DuckDB SQL equivalents of the word statistics reports."""

_TOKENIZE_EXPR = r"regexp_extract_all(text, '[^\pZ\t-\r\x1c-\x1f\x85]+')"

WORD_COUNTS = f"""
SELECT word, count(*) AS occurrences FROM (SELECT unnest({_TOKENIZE_EXPR}) AS word FROM documents) GROUP BY word
"""

TOP_WORDS = f"""
SELECT (row_number() OVER (ORDER BY occurrences DESC, word))::INT AS word_rank, word, occurrences
FROM ({WORD_COUNTS}) QUALIFY word_rank <= 12
"""

BUCKET_SUMMARY = f"""
SELECT CASE WHEN lower(word[1])[1] <= 'i' THEN 0 WHEN lower(word[1])[1] <= 'r' THEN 1 ELSE 2 END AS bucket_no,
       count(*) AS unique_words, sum(n)::BIGINT AS occurrences,
       list(word ORDER BY n DESC, word)[:12] AS top_words, list(n ORDER BY n DESC)[:12] AS top_counts
FROM ({WORD_COUNTS}) AS counts (word, n) GROUP BY bucket_no
"""

CHUNK_STATISTICS = f"""
WITH chunked AS (
    SELECT doc_id, words, (row_number() OVER (ORDER BY doc_id) - 1) // 3 AS chunk_id
    FROM (SELECT doc_id, {_TOKENIZE_EXPR} AS words FROM documents) WHERE len(words) > 0
),
chunks AS (
    SELECT chunk_id, min(doc_id) AS first_doc_id, count(*)::INT AS num_docs,
           flatten(list(words ORDER BY doc_id)) AS words
    FROM chunked GROUP BY chunk_id
),
counts AS (
    SELECT chunk_id, first_doc_id, num_docs, word, count(*) AS n, min(place) AS first_use
    FROM (SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place FROM chunks)
    GROUP BY ALL
)
SELECT chunk_id, first_doc_id, num_docs, sum(n)::BIGINT AS num_tokens,
       list(word ORDER BY n DESC, first_use)[:3] AS top_words
FROM counts GROUP BY ALL
"""
