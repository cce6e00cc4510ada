-- One row per use of a term: runs of letters, marks and numbers, without stop words.
SELECT article_id, published, term FROM (
  SELECT article_id, published, unnest(regexp_extract_all(lower(content), '[\p{L}\p{M}\p{N}]+')) AS term
  FROM {{article_table}} a
) WHERE NOT list_contains({{=STOP_WORDS}}, term)
