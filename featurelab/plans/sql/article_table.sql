-- Latest crawl of every article with the publication date parsed.
SELECT article_id, title, publication, author,
       CASE WHEN regexp_full_match(published, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(published, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(published, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(published, '%Y/%m/%d') AS DATE)
       END AS published,
       url, crawled_at, content
FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY crawled_at DESC) AS rk FROM articles)
WHERE rk = 1
