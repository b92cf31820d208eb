WITH p AS (SELECT cram_path, split_part(regexp_extract(cram_path, '[^/]*$'), '.', 1) AS sample_id, arg_min(batch_id, (submitted_at, ord)) AS batch_id,
                  min(submitted_at) AS first_submitted, count(*) AS submissions
           FROM sample_sheet GROUP BY cram_path)
SELECT *, count(*) OVER (PARTITION BY sample_id) > 1 AS shared_id FROM p
