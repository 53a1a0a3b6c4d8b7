WITH vectors AS (
  SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
  WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
  SELECT asking.vec_id AS query_id, vectors.vec_id, list_inner_product(asking.steps, vectors.steps)::BIGINT AS score
  FROM vectors AS asking JOIN vectors ON asking.vec_id <> vectors.vec_id WHERE asking.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
