WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, if(len(words) = 0, [], list_distinct(
               [array_to_string(words[place : place + 3], ' ') FOR place IN range(1, greatest(len(words) - 2, 2))]
           )) AS shingles
    FROM split
), members AS (
    SELECT DISTINCT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, partner FROM links
    UNION
    SELECT reachable.doc_id, links.partner FROM reachable JOIN links ON reachable.partner = links.doc_id
), components AS (
    SELECT doc_id, min(partner) AS least_id FROM reachable GROUP BY doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, coalesce(least_id, doc_id) AS component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets LEFT JOIN components USING (doc_id)
