, read_ AS (
    SELECT person, count(*) AS rows_read, count(*) FILTER (WHERE len(reasons) > 0) AS rows_rejected
    FROM checked GROUP BY person
), stored AS (SELECT person, count(*) AS n FROM history GROUP BY person)

SELECT r.person, r.rows_read, r.rows_rejected, coalesce(s.n, 0) AS rows_inserted,
    r.rows_read - r.rows_rejected - coalesce(s.n, 0) AS rows_skipped, coalesce(s.n, 0) AS table_rows
FROM read_ r LEFT JOIN stored s USING (person)
