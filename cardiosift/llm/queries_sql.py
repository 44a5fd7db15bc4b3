"""DuckDB reference SQL for testing the two deduplication queries against an all-pairs comparison."""

_COMPONENTS = """
    reached(id, other) AS (
        SELECT id, id FROM nodes
        UNION SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id),
    components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""

NEAR_DUPLICATES = rf"""
    WITH RECURSIVE
    worded AS (
        SELECT doc_id AS id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    placed AS (SELECT id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
    shingles AS (
        SELECT DISTINCT id, string_agg(word, ' ')
            OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
        FROM placed QUALIFY place <= greatest(n - 4, 1)),
    nodes AS (SELECT id, count(shingle) AS size FROM worded LEFT JOIN shingles USING (id) GROUP BY id),
    sharing AS (
        SELECT a.id, b.id AS other, count(*) AS shared FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT sharing.id, other FROM sharing JOIN nodes a ON a.id = sharing.id JOIN nodes b ON b.id = other
        WHERE 100 * shared >= 75 * (a.size + b.size - shared)),
    {_COMPONENTS}
    SELECT id AS doc_id, size AS n_shingles, component_id, id = component_id AS kept
    FROM nodes JOIN components USING (id)"""

EMBEDDING_DUPLICATES = f"""
    WITH RECURSIVE
    nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
    usable AS MATERIALIZED (
        SELECT * FROM nodes
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN vector]) AND list_bool_or([x != 0 FOR x IN vector])),
    links AS (
        SELECT a.id, b.id AS other FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
        WHERE a.id != b.id AND list_cosine_similarity(a.vector, b.vector) >= 0.93),
    {_COMPONENTS}
    SELECT id AS vec_id, count(other) AS n_links, component_id, id = component_id AS kept
    FROM components LEFT JOIN links USING (id) GROUP BY ALL"""
