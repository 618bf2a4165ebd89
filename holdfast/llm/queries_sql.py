"""DuckDB reference implementations of the corpus queries expressible in plain SQL, without hashing or signatures."""


def _shingles_sql(table: str, key: str) -> str:
    return rf"""
        SELECT DISTINCT {key}, unnest([tokens[i:i + 4] FOR i IN range(1, greatest(len(tokens) - 3, 2))]) AS shingle
        FROM (SELECT {key}, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS tokens FROM {table})
        WHERE len(tokens) > 0"""


BENCHMARK_LEAKS = f"""
    WITH items AS (
        SELECT *, count(*) OVER (PARTITION BY item_id) AS item_shingles FROM ({_shingles_sql("benchmark", "item_id")}))
    SELECT doc_id, item_id, count(*) AS shared_shingles, item_shingles, count(*) / item_shingles AS containment
    FROM ({_shingles_sql("documents", "doc_id")}) JOIN items USING (shingle)
    GROUP BY doc_id, item_id, item_shingles HAVING containment >= 0.8"""


def _leave_one_out_count_sql(ngram: str) -> str:
    return f"count(*) OVER (PARTITION BY {ngram}) - count(*) OVER (PARTITION BY doc_id, {ngram})"


LANGUAGE_MODEL_SCORES = rf"""
    WITH split AS (SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS words FROM documents),
    ngrams AS (
        SELECT *, lag(c) OVER reading AS b, lag(c, 2) OVER reading AS a
        FROM (SELECT doc_id, unnest(words) AS c, generate_subscripts(words, 1) AS place FROM split)
        WINDOW reading AS (PARTITION BY doc_id ORDER BY place)),
    counted AS (
        SELECT doc_id, place, {_leave_one_out_count_sql("NULL")} AS n0, {_leave_one_out_count_sql("c")} AS n1,
               if(place > 1, {_leave_one_out_count_sql("b, c")}, 0) AS n2, if(place > 2, {_leave_one_out_count_sql("a, b, c")}, 0) AS n3
        FROM ngrams),
    scored AS (
        SELECT doc_id, least(place, 3) - sign(n1) - sign(n2) - sign(n3) AS backoffs,
               CASE WHEN n3 > 0 THEN n3 / lag(n2) OVER reading WHEN n2 > 0 THEN n2 / lag(n1) OVER reading
                    WHEN n1 > 0 THEN n1 / n0 ELSE 1 / (n0 + 1) END AS share
        FROM counted WINDOW reading AS (PARTITION BY doc_id ORDER BY place))
    SELECT doc_id, count(share) AS n_words, coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
           coalesce(sum(ln(share) + backoffs * ln(0.4)), 0) AS log_score,
           exp(-log_score / nullif(n_words, 0)) AS perplexity
    FROM documents LEFT JOIN scored USING (doc_id) GROUP BY doc_id"""
