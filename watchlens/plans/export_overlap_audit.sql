, rows_ AS (
    SELECT n.person, n.src_file, n.activity_hash, n."time", f.landed_at
    FROM normalized n LEFT JOIN export_files f ON f.export_file = n.src_file
), keys AS (SELECT DISTINCT person, src_file, landed_at, activity_hash FROM rows_),
firsts AS (
    SELECT person, activity_hash, arg_min(src_file, struct_pack(l := landed_at, f := src_file)) AS first_file
    FROM keys GROUP BY ALL
), per_key AS (
    SELECT k.src_file, count(*) AS distinct_keys, count(*) FILTER (WHERE f.first_file <> k.src_file) AS seen_before
    FROM keys k JOIN firsts f USING (person, activity_hash) GROUP BY k.src_file
), per_row AS (
    SELECT src_file, person, count(*) AS entries, min("time") AS min_time, max("time") AS max_time
    FROM rows_ GROUP BY ALL
)
SELECT r.src_file AS export_file, r.person, r.entries, k.distinct_keys, k.seen_before,
    k.distinct_keys - k.seen_before AS new_keys, r.min_time, r.max_time
FROM per_row r JOIN per_key k USING (src_file)
