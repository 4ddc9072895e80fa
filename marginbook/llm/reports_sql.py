"""DuckDB reference queries for the reports expressible in plain SQL. Tests compare them to Spark."""

_LOWERCASE_TRANSLATE_ARGS = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

URL_VERDICTS = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), located AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWERCASE_TRANSLATE_ARGS}) AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM located u LEFT JOIN rules r
  ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(r.host || r.path) DESC) = 1
"""

EXACT_DUPLICATE_GROUPS = f"""
WITH texts AS (SELECT doc_id, translate(coalesce(text, ''), {_LOWERCASE_TRANSLATE_ARGS}) AS text FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM keep_id AS kept, sha256(text) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY text)
"""

#: The source mix report without ``taken``, which depends on Spark's hash function. The allocation
#: per unit of weight is the maximum, over all n, when the first n sources to hit their limit are
#: capped there (water-filling).
SOURCE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (3 * sum(source_size) OVER unlimited - 2 * sum(source_size) OVER ())
           / sum(weight) OVER unlimited AS level
    FROM sources
    WINDOW unlimited AS (ORDER BY source_size / weight DESC, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized d JOIN sources s ON d.source IS NOT DISTINCT FROM s.source
"""

_ASSIGN_CLUSTERS_CTE = """
nearest_{round} AS MATERIALIZED (
    SELECT vec_id, point, cluster,
           list_sum([(point[i] - centroid[i]) * (point[i] - centroid[i]) FOR i IN range(1, 65)])
               ::BIGINT AS distance
    FROM points, centroids_{round}
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance, cluster) = 1
)"""

_UPDATE_CENTROIDS_CTE = """
centroids_{next} AS MATERIALIZED (
    SELECT cluster, coalesce(moved, centroid) AS centroid
    FROM centroids_{round} LEFT JOIN (
        SELECT cluster, list(mean ORDER BY i) AS moved
        FROM (SELECT cluster, i, floor(sum(point[i]) / count(*))::BIGINT AS mean
              FROM nearest_{round}, range(1, 65) AS components(i) GROUP BY ALL)
        GROUP BY cluster) USING (cluster)
)"""

EMBEDDING_CLUSTERS = f"""
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id,
           [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids_0 AS (
    SELECT (row_number() OVER (ORDER BY sha256(concat('2:', vec_id)), point) - 1)::INT AS cluster,
           point AS centroid
    FROM points QUALIFY cluster < 40
), {",".join(f"{_ASSIGN_CLUSTERS_CTE},{_UPDATE_CENTROIDS_CTE}".format(round=n, next=n + 1) for n in range(5))},
{_ASSIGN_CLUSTERS_CTE.format(round=5)}
SELECT vec_id, cluster, distance,
       sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia,
       sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM nearest_5 JOIN centroids_5 USING (cluster)
"""
