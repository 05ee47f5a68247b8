-- Groups of documents whose five-word shingle sets have a Jaccard similarity of 0.8 or more. Ids must be unique.
WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[place + 1:place + 5], ' ') FOR place IN range(greatest(len(words) - 4, 1))])
               AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), intersections AS (
    SELECT own.doc_id, other.doc_id AS partner, count(*) AS shared
    FROM shingles own JOIN shingles other ON own.shingle = other.shingle AND own.doc_id <> other.doc_id
    GROUP BY ALL
), links AS (
    SELECT own.doc_id, partner
    FROM intersections JOIN sizes own USING (doc_id) JOIN sizes other ON other.doc_id = partner
    WHERE 100 * shared >= 80 * (own.n_shingles + other.n_shingles - shared)
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, partner FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles,
       (SELECT min(reached) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
