-- What the query top_matches returns, in DuckDB's dialect: every query against every vector.
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS weights
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, d.vec_id, list_inner_product(
        q.weights[:len(d.weights)], d.weights[:len(q.weights)])::BIGINT AS score
    FROM vectors q JOIN vectors d ON q.vec_id <> d.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores
QUALIFY rank <= 5
