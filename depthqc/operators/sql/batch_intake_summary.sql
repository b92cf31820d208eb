WITH p AS (SELECT batch_id, cram_path, split_part(regexp_extract(cram_path, '[^/]*$'), '.', 1) AS sample_id, count(*) AS n FROM sample_sheet GROUP BY ALL),
s AS (SELECT batch_id, sample_id, count(*) AS paths FROM p GROUP BY ALL)
SELECT batch_id,
       (SELECT count(*) FROM sample_sheet x WHERE x.batch_id = b.batch_id) AS submissions,
       (SELECT count(*) FROM p WHERE p.batch_id = b.batch_id) AS files,
       (SELECT count(*) FROM s WHERE s.batch_id = b.batch_id) AS samples,
       (SELECT count(*) FROM p WHERE p.batch_id = b.batch_id AND n > 1) AS resubmitted,
       (SELECT count(*) FROM s WHERE s.batch_id = b.batch_id AND paths > 1) AS split_samples,
       min(submitted_at) AS first_at, max(submitted_at) AS last_at
FROM sample_sheet b GROUP BY batch_id
