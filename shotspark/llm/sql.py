"""DuckDB reference queries for tests, covering this package's queries that SQL can express."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"

EXACT_DUPLICATE_GROUPS = f"""
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, {_LOWERED} AS lowered FROM documents)
WINDOW equal AS (PARTITION BY lowered)"""

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE
    words AS (
        SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS w FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(w) - 1, 2)),
            lambda i: concat_ws(' ', w[i], w[i + 1], w[i + 2]))) AS shingle
        FROM words WHERE len(w) > 0),
    sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    links AS (
        SELECT a, b
        FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
              FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common >= 85 * (x.n_shingles + y.n_shingles - common)),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles"""

_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS w FROM documents),
    items AS (
        SELECT item_id::VARCHAR AS item, {_WORDS} AS w, least(len(w), 13) AS n FROM benchmark),
    windows AS (
        SELECT DISTINCT item, n, unnest(list_transform(
            range(1, len(w) - n + 2), lambda i: array_to_string(w[i:i + n - 1], ' '))) AS phrase
        FROM items WHERE n > 0),
    doc_words AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS i FROM docs),
    tails AS (
        SELECT doc_id, i, list(word) OVER (
            PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS tail
        FROM doc_words),
    hits AS (
        SELECT doc_id, item, unnest(range(i, i + n)) AS hit
        FROM (SELECT doc_id, i, n, array_to_string(tail[:n], ' ') AS phrase
              FROM tails, (SELECT DISTINCT n FROM windows))
        JOIN windows USING (n, phrase))
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words"""

FILL_IN_MIDDLE_DIGESTS = r"""
WITH drawn AS (
        SELECT doc_id, coalesce(text, '') AS whole,
               regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
               list_transform(
                   [1, 9, 17, 25],
                   lambda i: ('0x' || substr(sha256('7:' || doc_id), i, 8))::BIGINT) AS draws,
               least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
               greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high
        FROM documents),
    parts AS (
        SELECT doc_id, whole, n,
               CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
                    WHEN draws[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form,
               coalesce(array_to_string(lines[1:low], ''), '') AS head,
               coalesce(array_to_string(lines[low + 1:high], ''), '') AS middle,
               coalesce(array_to_string(lines[high + 1:n], ''), '') AS tail
        FROM drawn)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(head)) AS prefix_chars,
       if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parts"""
